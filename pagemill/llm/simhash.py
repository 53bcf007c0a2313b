"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking.

Based on Charikar (2002) and Manku, Jain and Das Sarma (2007). Fingerprints are deduplicated before
pairs are generated, so a group of exact duplicates of any size costs as much as one document.
"""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.batches import (
    Words,
    column,
    segment_ids,
    concat_ranges,
    with_arrow_columns,
)
from pagemill.operators.graphs import connected_components
from pagemill.operators.skew import skew_join
from pagemill.scratch import frees_scratch, materialize, materialize_and_count

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
# Blocks per join key. Fingerprints are split into max_distance + SHARED_BLOCKS blocks.
SHARED_BLOCKS = 3
# Larger buckets are split again on their unmasked bits instead of being self-joined.
MAX_BUCKET_SIZE = 128

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def _simhash_batch(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = Words.split(pc.ascii_lower(texts))
    word_counts = words.counts
    n_shingles = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_ids = segment_ids(n_shingles)
    first_words = concat_ranges(words.firsts[:-1], n_shingles)
    starts = words.offsets[first_words]
    ends = (
        words.offsets[first_words + np.minimum(word_counts, shingle_words)[text_ids]]
        - 1
    )
    shingles = map(words.data.tobytes().__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )

    # A histogram of byte values gives the majority vote for eight bits at once.
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            text_ids * 256 + values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority = 2 * (histogram @ _BYTE_TO_BITS) > n_shingles[:, None]
        fingerprints[:, byte_index] = np.packbits(majority)
    return [fingerprints.view(np.int64).ravel()]


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Replace ``text`` with its 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle; a null or
    blank text has fingerprint 0.
    """
    simhash_fn = partial(_simhash_batch, shingle_words)
    return with_arrow_columns(
        documents, [F.col("text")], simhash_fn, "fingerprint bigint", drop=["text"]
    )


def refine_mask(mask: int, max_distance: int) -> set[int]:
    """Return extensions of ``mask`` such that close values matching on it match on at least one.

    The unmasked bits are distributed round-robin into blocks, of which at most ``max_distance``
    contain a differing bit. Masks are signed, like Spark's integers.
    """
    bits = [*(1 << position for position in range(63)), -1 << 63]
    unmasked_bits = [bit for bit in bits if not mask & bit]
    n_blocks = max_distance + SHARED_BLOCKS
    blocks = [sum(unmasked_bits[block::n_blocks]) for block in range(n_blocks)]
    return {mask | sum(shared) for shared in combinations(blocks, SHARED_BLOCKS)}


def _split_oversized_buckets(
    oversized: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Assign more selective masks to fingerprints. Different buckets may refine to the same one."""
    # The number of masks is bounded by the distance alone: at 2, it grows tenfold with each split.
    refinements = [
        (mask, refined) for mask in masks for refined in refine_mask(mask, max_distance)
    ]
    refinements = oversized.sparkSession.createDataFrame(
        pa.table([*zip(*refinements)], ["mask", "cut"])
    )
    return (
        oversized.join(F.broadcast(refinements), "mask")
        .selectExpr("fingerprint", "cut mask")
        .distinct()
    )


@frees_scratch
def close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all ``src`` < ``dst`` pairs of distinct ``fingerprint`` values within ``max_distance``.

    The metric is Hamming distance. Oversized buckets are split until they are small enough. This
    terminates because a bucket with n unmasked bits holds at most 2**n values. No pair is missed,
    and no oversized bucket is self-joined.
    """
    max_bucket = max(max_bucket, 2**max_distance)
    bucket_keys = ["mask", "shared"]
    initial_masks = F.lit(sorted(refine_mask(0, max_distance))).cast("array<bigint>")
    members = fingerprints.select("fingerprint", F.explode(initial_masks).alias("mask"))
    pair_dfs = []
    while True:
        members = members.selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS shared"
        )
        bucket_sizes = materialize(
            members.groupBy(*bucket_keys).count().filter("count > 1"), "buckets"
        )
        members = materialize(skew_join(members, bucket_sizes, bucket_keys), "members")
        small_buckets = members.filter(F.col("count") <= max_bucket)
        left, right = (
            small_buckets.selectExpr(*bucket_keys, f"fingerprint AS {alias}")
            for alias in ("src", "dst")
        )
        candidates = left.join(right, bucket_keys).filter("src < dst")
        pair_dfs.append(
            candidates.filter(f"bit_count(src ^ dst) <= {max_distance}").select(
                "src", "dst"
            )
        )
        oversized = members.filter(F.col("count") > max_bucket)
        if not (masks := oversized.agg(F.collect_set("mask")).first()[0]):
            return reduce(DataFrame.union, pair_dfs).distinct()
        members = _split_oversized_buckets(oversized, masks, max_distance)


def _cluster_fingerprints(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint to the smallest ``member`` of its connected component, as ``leader``."""
    deduplicated = fingerprinted.groupBy("fingerprint").agg(
        F.min("member").alias("member")
    )
    deduplicated = materialize(deduplicated, "classes")
    edges, n_edges = materialize_and_count(
        close_pairs(deduplicated, max_distance), "links"
    )
    if not n_edges:
        return deduplicated.withColumnRenamed("member", "leader")
    vertices = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    labels = connected_components(vertices, edges).selectExpr(
        "id AS fingerprint", "component_id"
    )
    labels = materialize(labels.join(deduplicated, "fingerprint"), "labels")
    leaders = labels.groupBy("component_id").agg(F.min("member").alias("leader"))
    with_leaders = skew_join(labels.drop("member"), leaders, ["component_id"])
    return deduplicated.join(with_leaders, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, member) AS leader"
    )


# Sort key that orders rows by id, nulls last. The text hash breaks ties between equal ids.
_MEMBER_SQL = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS version)"


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    members = documents.selectExpr(f"{_MEMBER_SQL} AS member", "text")
    return materialize(compute_fingerprints(members, shingle_words), "fingerprints")


@frees_scratch
def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    The component id is the smallest id reachable through close fingerprints. Null and blank texts
    are linked like any other. Duplicate rows or ids each produce an output row. Rows with a null
    id also link other rows; the component id is null only if every member's id is null.
    """
    fingerprinted = _materialize_fingerprints(documents, shingle_words)
    leaders = materialize(_cluster_fingerprints(fingerprinted, max_distance), "leaders")
    return skew_join(fingerprinted, leaders, ["fingerprint"]).selectExpr(
        "member.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


@frees_scratch
def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Duplicate rows collapse to one. A row with a null id is kept only if its group has no other id.
    """
    leaders = _cluster_fingerprints(
        _materialize_fingerprints(documents, shingle_words), max_distance
    )
    leaders = materialize(leaders.selectExpr("leader AS member").distinct(), "leaders")
    row_struct = F.struct(*map(column, documents.columns))
    rows = documents.select(
        F.expr(_MEMBER_SQL).alias("member"), row_struct.alias("row")
    )
    # With top-level key columns, the deduplication and semi join share one shuffle of the texts.
    key_exprs = (
        "member.unnamed",
        "coalesce(member.doc_id, 0) AS doc_id",
        "member.version",
    )
    leaders = leaders.selectExpr(*key_exprs)
    deduplicated = rows.selectExpr(*key_exprs, "row").dropDuplicates(leaders.columns)
    return deduplicated.join(leaders, leaders.columns, "left_semi").select("row.*")
