"""Exact substring deduplication using super-k-mer partitioning.

A window is a word n-gram, and its minimiser is the smallest hash of the shorter n-grams inside it.
Equal windows have equal minimisers, and consecutive windows usually share one. As in k-mer counters
(Li et al. 2013, Deorowicz et al. 2015), such windows are shuffled to the minimiser's bucket as one
string, a super-k-mer. This shuffles each word about three times instead of once per window. Within
a bucket, windows are compared by their text, so a hash collision can never remove a word.

Two optimisations keep buckets small. Super-k-mers are deduplicated within each batch, and only the
earliest document's is shuffled because the others are known duplicates. Windows with a hot (very
frequent) minimiser are partitioned by their own hash instead, which limits skew.

A shuffle block is the data one batch sends to one bucket. Larger corpora have more buckets and
smaller blocks, so small blocks are encoded and decoded with vectorised operations, not one by one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pagemill.llm.batches import (
    GOLDEN_GAMMA,
    SPACE_BYTE,
    Words,
    split_batches,
    column,
    flatten_to_bytes,
    is_non_whitespace,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    as_binary_array,
    with_arrow_columns,
    find_word_bounds,
)
from pagemill.scratch import frees_scratch, materialize, materialize_and_measure
from pagemill.session import get_shuffle_partitions

WINDOW_WORDS = 13
MINIMISER_WORDS = 4
BUCKET_BYTES = 6 << 20
BUCKETS_PER_TASK = 8
# Sample every Nth super-k-mer to estimate bucket sizes. Bucket sizes never affect the result.
PLANNING_SAMPLE_STRIDE = 256
# Any minimiser outside the top N accounts for less than 1/N of the total bytes.
MAX_HOT_MINIMISERS = 1 << 20
# Shuffle blocks with fewer super-k-mers are not worth the compression overhead.
MIN_RUNS_TO_COMPRESS = 16

# Source location of a super-k-mer. The version (a text hash) distinguishes rows that share an id.
_ORIGIN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("stop", "<i4")]
)
_SPANS_SCHEMA = "doc_id bigint, version int, start int, stop int"
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "is_packed": pa.bool_(),
        "origins": pa.binary(),
        "phrases": pa.binary(),
    }
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _word_hashes(words: Words) -> np.ndarray:
    """Hash each word in full, eight bytes at a time, since URLs may differ only in the middle."""
    padded = np.append(words.data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=1)
    starts = words.offsets[:-1]
    lengths = np.diff(words.offsets)
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    tail_idx = np.flatnonzero(lengths > 8)
    tails = uint64_view[starts[tail_idx] + lengths[tail_idx] - 8]
    hashes[tail_idx] ^= splitmix64(
        tails + lengths[tail_idx].astype(np.uint64) * GOLDEN_GAMMA
    )
    inner_idx = tail_idx[lengths[tail_idx] > 16]
    n_inner = (lengths[inner_idx] - 9) // 8
    positions = concat_ranges(np.ones_like(n_inner), n_inner)
    inner_chunks = uint64_view[starts[inner_idx].repeat(n_inner) + 8 * positions]
    inner_chunks = splitmix64(inner_chunks + positions.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[inner_idx] += np.add.reduceat(inner_chunks, lengths_to_offsets(n_inner)[:-1])
    return splitmix64(hashes)


def _hash_ngrams(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    combined = hashes[starts]
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset:][starts]
    return splitmix64(combined)


def _merge_spans(origins: np.ndarray) -> pa.RecordBatch:
    """Return a batch of spans, merging each into the previous one if it continues that span."""
    is_first = run_start_mask(origins["doc_id"], origins["version"])
    starts, stops = origins["start"], origins["stop"]
    is_first[1:] |= (starts[1:] > stops[:-1]) | (starts[1:] < starts[:-1])
    merged = origins[is_first]
    merged["stop"] = np.maximum.reduceat(stops, np.flatnonzero(is_first))
    return pa.record_batch({name: merged[name].copy() for name in _ORIGIN_DTYPE.names})


def _has_earlier_occurrence(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group also contains a smaller document id."""
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[group_ids]


@dataclass(frozen=True)
class _Runs:
    """A collection of super-k-mers, with their text and source locations."""

    phrases: pa.LargeBinaryArray
    origins: np.ndarray

    @classmethod
    def of_words(cls, data: np.ndarray, origins: np.ndarray) -> "_Runs":
        """Split a buffer of space-terminated words using the span lengths in ``origins``."""
        word_starts = np.append(0, np.flatnonzero(data == SPACE_BYTE) + 1)
        phrase_offsets = lengths_to_offsets(origins["stop"] - origins["start"])
        return cls(as_binary_array(data, word_starts[phrase_offsets]), origins)

    @classmethod
    def joined(cls, parts: list["_Runs"]) -> "_Runs":
        phrases = pa.concat_arrays([part.phrases for part in parts])
        return cls(phrases, np.concatenate([part.origins for part in parts]))

    def without_copies(self) -> tuple["_Runs", np.ndarray]:
        """Drop super-k-mers found in an earlier document. Return the rest and dropped origins."""
        group_ids = self.phrases.dictionary_encode().indices.to_numpy()
        is_dup = _has_earlier_occurrence(group_ids, self.origins["doc_id"])
        return (
            _Runs(self.phrases.filter(~is_dup), self.origins[~is_dup]),
            self.origins[is_dup],
        )

    def repeated_windows(self, width: int) -> np.ndarray:
        """Return the origins of the windows that also occur in an earlier document."""
        words = Words.of_phrases(self.phrases)
        phrase_idx, starts = words.windows(width)
        # Prefilter by hash to skip the many unique windows, then sort the candidates by text.
        hashes = _hash_ngrams(_word_hashes(words), starts, width)
        _, group_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_candidate = counts[group_ids] > 1
        phrase_idx = phrase_idx[is_candidate]
        starts = starts[is_candidate]
        ranks = pc.rank(
            words.phrases(starts, np.full(len(starts), width)), tiebreaker="dense"
        )
        origins = self.origins[phrase_idx]
        origins["start"] += starts - words.firsts[phrase_idx]
        origins["stop"] = origins["start"] + width
        return origins[
            _has_earlier_occurrence(
                ranks.to_numpy().astype(np.int64), origins["doc_id"]
            )
        ]


def _extract_super_kmers(
    words: Words, width: int, hot: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, first word index, word count and partition key of each super-k-mer."""
    hashes = _word_hashes(words)
    minimiser_width = min(MINIMISER_WORDS, width)
    row_idx, window_starts = words.windows(width)
    min_hashes = _hash_ngrams(
        hashes, np.arange(len(hashes) - minimiser_width + 1), minimiser_width
    )
    for _ in range(width - minimiser_width):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    keys = min_hashes[window_starts]
    if len(hot):
        is_hot = hot[np.searchsorted(hot, keys) % len(hot)] == keys
        keys[is_hot] = _hash_ngrams(hashes, window_starts[is_hot], width)
    run_starts = np.flatnonzero(run_start_mask(row_idx, keys))
    n_words = np.diff(run_starts, append=len(keys)) + width - 1
    return row_idx[run_starts], window_starts[run_starts], n_words, keys[run_starts]


def _estimate_minimiser_sizes(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.split(batch["text"])
        super_kmers = _extract_super_kmers(words, width, np.empty(0, np.uint64))
        _, starts, n_words, keys = (
            values[::PLANNING_SAMPLE_STRIDE] for values in super_kmers
        )
        n_bytes = (
            words.offsets[starts + n_words] - words.offsets[starts]
        ) * PLANNING_SAMPLE_STRIDE
        yield pa.record_batch({"minimiser": keys.astype(np.int64), "n_bytes": n_bytes})


def _plan_buckets(
    texts: DataFrame, width: int, bucket_bytes: int
) -> tuple[int, np.ndarray]:
    """Return the bucket count and the sorted hot minimisers, each large enough to skew a bucket."""
    sizes_df = map_batches(
        texts, partial(_estimate_minimiser_sizes, width), "minimiser long, n_bytes long"
    )
    sizes_df, metrics = materialize_and_measure(
        sizes_df, "minimisers", total=F.sum("n_bytes")
    )
    total_bytes = metrics["total"] or 0
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession), total_bytes // bucket_bytes + 1
    )
    hot_df = (
        sizes_df.groupBy("minimiser")
        .agg(F.expr("sum(n_bytes) AS n_bytes"), F.expr("count(*) AS n_seen"))
        .where(f"n_seen > 2 AND n_bytes > {total_bytes // n_buckets // 4}")
        .orderBy(F.desc("n_bytes"))
        .limit(MAX_HOT_MINIMISERS)
    )
    return n_buckets, np.sort(
        hot_df.select("minimiser").toArrow()[0].to_numpy().astype(np.uint64)
    )


def _compress_records(
    compressor: zstandard.ZstdCompressor, values: np.ndarray
) -> bytes:
    """Transpose records into byte planes and compress them, since their high bytes rarely vary."""
    return compressor.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    )


def _decompress_records(
    decompressor: zstandard.ZstdDecompressor, packed: bytes, dtype: np.dtype
) -> np.ndarray:
    planes = np.frombuffer(decompressor.decompress(packed), np.uint8)
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def _encode_shuffle_blocks(
    compressor: zstandard.ZstdCompressor, buckets: np.ndarray, super_kmers: _Runs
) -> Iterator[pa.RecordBatch]:
    """Encode super-k-mers sorted by bucket, yielding small raw blocks and then compressed ones."""
    data, offsets = flatten_to_bytes(super_kmers.phrases)
    bounds = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
    is_packed = np.diff(bounds) >= MIN_RUNS_TO_COMPRESS
    origins = as_binary_array(
        super_kmers.origins.view(np.uint8), bounds * _ORIGIN_DTYPE.itemsize
    )
    raw_columns = [
        buckets[bounds[:-1]],
        is_packed,
        origins,
        as_binary_array(data, offsets[bounds]),
    ]
    yield pa.record_batch(raw_columns, _SHUFFLE_BLOCK_SCHEMA.names).filter(
        ~is_packed
    ).cast(_SHUFFLE_BLOCK_SCHEMA)
    compressed_blocks = [
        {
            "bucket": buckets[start],
            "is_packed": True,
            "origins": _compress_records(compressor, super_kmers.origins[start:stop]),
            "phrases": _compress_records(
                compressor, data[offsets[start] : offsets[stop]]
            ),
        }
        for start, stop in zip(bounds[:-1][is_packed], bounds[1:][is_packed])
    ]
    yield pa.RecordBatch.from_pylist(compressed_blocks, _SHUFFLE_BLOCK_SCHEMA)


def _decode_shuffle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(bucket, origins, words)`` from sorted blocks, decoding small blocks in bulk."""
    decompress = partial(_decompress_records, zstandard.ZstdDecompressor())
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(buckets)), len(batch)]
        ):
            blocks = batch[start:stop]
            if len(raw_blocks := blocks.filter(pc.invert(blocks["is_packed"]))):
                origins, words = (
                    flatten_to_bytes(raw_blocks[name])[0]
                    for name in ("origins", "phrases")
                )
                yield buckets[start], origins.view(_ORIGIN_DTYPE), words
            for block in blocks.filter(blocks["is_packed"]).to_pylist():
                words = block["phrases"] and decompress(block["phrases"], np.uint8)
                yield buckets[start], decompress(block["origins"], _ORIGIN_DTYPE), words


def _partition_into_buckets(
    width: int, n_buckets: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a shuffle block per batch and bucket. Blocks without phrases hold known duplicates."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in split_batches(batches):
        words = Words.split(batch["text"])
        row_idx, starts, n_words, keys = _extract_super_kmers(words, width, hot.value)
        origins = np.empty(len(row_idx), _ORIGIN_DTYPE)
        for name in ("doc_id", "version"):
            origins[name] = batch[name].to_numpy()[row_idx]
        origins["start"] = starts - words.firsts[row_idx]
        origins["stop"] = origins["start"] + n_words
        phrases = words.phrases(starts, n_words)
        is_dup = _has_earlier_occurrence(
            phrases.dictionary_encode().indices.to_numpy(), origins["doc_id"]
        )

        buckets = (splitmix64(keys) % np.uint64(n_buckets)).astype(np.int64)
        keep_idx = np.flatnonzero(~is_dup)
        keep_idx = keep_idx[np.argsort(buckets[keep_idx], kind="stable")]
        yield from _encode_shuffle_blocks(
            compressor,
            buckets[keep_idx],
            _Runs(phrases.take(keep_idx), origins[keep_idx]),
        )
        if is_dup.any():
            duplicates_block = {
                "bucket": int(origins["version"].sum()) % n_buckets,
                "is_packed": True,
                "origins": _compress_records(compressor, origins[is_dup]),
            }
            yield pa.RecordBatch.from_pylist([duplicates_block], _SHUFFLE_BLOCK_SCHEMA)


def _find_duplicate_spans(
    width: int, bucket_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows, processing one bucket at a time."""
    for _, bucket_blocks in groupby(_decode_shuffle_blocks(batches), itemgetter(0)):
        buffered, remaining_bytes = [], 2 * bucket_bytes
        for _, origins, words in bucket_blocks:
            if words is None:
                yield _merge_spans(origins)
                continue
            buffered.append(_Runs.of_words(words, origins))
            remaining_bytes -= len(words)
            if remaining_bytes < 0:
                # Deduplicate the buffer: a very common passage arrives once from every batch.
                super_kmers, duplicate_origins = _Runs.joined(buffered).without_copies()
                buffered = [super_kmers]
                remaining_bytes = max(bucket_bytes, super_kmers.phrases.nbytes)
                yield _merge_spans(duplicate_origins)
        if buffered:
            super_kmers, buffered = _Runs.joined(buffered), []
            yield _merge_spans(super_kmers.repeated_windows(width))


@frees_scratch
def repeated_spans(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Find the word ``spans`` ``[start, stop)`` that also occur in a document with a smaller id.

    Returns one row per ``doc_id`` and ``version`` (the hash of the text) that has duplicate spans.
    The spans in each row are sorted and may overlap.
    """
    texts = documents.where("doc_id IS NOT NULL").selectExpr(
        "text", "bigint(doc_id) AS doc_id", "hash(text) AS version"
    )
    n_buckets, hot_keys = _plan_buckets(
        texts.select("text"), window_words, bucket_bytes
    )
    spark = documents.sparkSession
    n_tasks = max(get_shuffle_partitions(spark), n_buckets // BUCKETS_PER_TASK)
    build_blocks = partial(
        _partition_into_buckets,
        window_words,
        n_buckets,
        spark.sparkContext.broadcast(hot_keys),
    )
    blocks_df = map_batches(
        texts, build_blocks, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
    )
    blocks_df = blocks_df.repartitionById(n_tasks, F.expr(f"int(bucket % {n_tasks})"))
    find_spans = partial(_find_duplicate_spans, window_words, bucket_bytes)
    spans_df = map_batches(
        blocks_df.sortWithinPartitions("bucket"), find_spans, _SPANS_SCHEMA
    )
    sorted_spans = F.expr("sort_array(collect_set(struct(start, stop))) AS spans")
    return materialize(spans_df.groupBy("doc_id", "version").agg(sorted_spans), "spans")


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    """Remove the words in ``spans``, along with their trailing whitespace."""
    data, offsets = flatten_to_bytes(texts)
    starts, _ = find_word_bounds(is_non_whitespace(data), offsets)
    first_word_idx = np.searchsorted(starts, offsets)
    span_base = np.repeat(
        first_word_idx[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start_counts, stop_counts = (
        np.bincount(span_base + endpoints.to_numpy(), minlength=len(starts) + 1)
        for endpoints in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0

    n_words = np.diff(first_word_idx)
    stops = np.minimum(
        np.append(starts, len(data))[1:], np.repeat(offsets[1:], n_words)
    )
    deltas = np.zeros(len(data) + 1, np.int8)
    deltas[starts[is_removed]] = 1
    deltas[stops[is_removed]] -= 1
    retained_bytes = data[np.cumsum(deltas[:-1], dtype=np.int8) == 0]
    deduped = as_binary_array(
        retained_bytes,
        offsets - lengths_to_offsets((stops - starts) * is_removed)[first_word_idx],
    )
    deduped = pc.if_else(texts.is_valid(), deduped.view(pa.large_string()), None)
    return [deduped, n_words, np.diff(lengths_to_offsets(is_removed)[first_word_idx])]


@frees_scratch
def remove_repeats(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove from ``text`` every window of words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation; the remaining text keeps
    its formatting. Adds or replaces ``n_words`` and ``n_removed``, and preserves all rows and all
    other columns. Null texts and texts shorter than a window are unchanged. Duplicates within a
    text, or between rows with the same id, are ignored. Rows with a null id are left unchanged and
    do not cause removals from other rows.
    """
    spans_df = repeated_spans(documents, window_words, bucket_bytes)
    count_cols = ["n_words", "n_removed"]
    passthrough = F.struct(*map(column, documents.drop("text", *count_cols).columns))
    keyed_df = documents.select(
        "doc_id", F.hash("text").alias("version"), "text", passthrough.alias("row")
    )
    deduped_df = with_arrow_columns(
        keyed_df.join(spans_df, ["doc_id", "version"], "left"),
        [F.col("text"), F.col("spans")],
        _remove_spans,
        "text string, n_words bigint, n_removed bigint",
        drop=["doc_id", "version", "spans"],
    )
    ordered_cols = map(column, documents.drop(*count_cols).columns)
    return deduped_df.select("row.*", "text", *count_cols).select(
        *ordered_cols, *count_cols
    )
