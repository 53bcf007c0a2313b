"""Cluster articles into topics using spherical k-means over TF-IDF vectors.

The vectors are materialized once, bucketed into blocks of pages, and stay in place. In each
iteration, a block receives the centroid weights for the terms it contains and returns partial sums
for those terms. Centroids are stored as a table with one row per term, so every term gets its own
dimension regardless of vocabulary size.
"""

import math
import warnings
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.operators.arrays import count_elements
from pagemill.operators.skew import skew_join
from pagemill.scratch import (
    IterationState,
    materialize_and_measure,
    materialize_bucketed,
)

N_TOPICS = 8
N_TOPIC_TERMS = 10
# K-means has converged when at most this fraction of pages would change cluster.
CONVERGENCE_TOLERANCE = 0.02
# Smaller inputs skip the balance check, as they may really have fewer topics or a dominant one.
MIN_BALANCED_PAGES = 500
MAX_INIT_ATTEMPTS = 10
# Approximate number of weights a task holds at once. Smaller blocks duplicate more terms.
BLOCK_WEIGHTS = 2_000_000


class TopicResult(NamedTuple):
    """Each page's ``cluster``, and each cluster's ``n_pages`` and top-weighted ``terms``."""

    pages: DataFrame
    summary: DataFrame


class _PageVectors(NamedTuple):
    """TF-IDF vectors with one row per page, bucketed by ``block``."""

    rows: DataFrame
    n_blocks: int


class _Centroids(NamedTuple):
    """One row per ``term``, with each cluster's summed weight and the ``blocks`` that need it.

    ``lengths`` holds the L2 norm of each centroid.
    """

    rows: DataFrame
    lengths: list[float]


class _Clustering(NamedTuple):
    """Each page's ``cluster``, and the cluster centroids and sizes."""

    pages: DataFrame
    centres: _Centroids
    sizes: list[int]


def _get_centroid_columns(n_topics: int) -> list[str]:
    return [f"centre_{c}" for c in range(n_topics)]


def _build_tfidf_vectors(articles: DataFrame) -> _PageVectors:
    """Compute each page's ``terms``, their non-zero TF-IDF ``weights`` and the L2 norm ``length``.

    ``draw`` is a hash of the terms, shared by pages with identical vectors. Weights are normalized
    at the point of use, because unnormalized values repeat and so compress well.
    """
    articles, metrics = materialize_and_measure(
        articles, "articles", pages=F.count("*")
    )
    idf, metrics = materialize_and_measure(
        articles.selectExpr("explode(array_distinct(terms)) AS term")
        .groupBy("term")
        .agg(
            F.expr("count(*) AS n_pages"),
            F.expr(f"ln({metrics['pages']} / count(*)) AS rarity"),
        )
        .filter("rarity > 0"),
        "rarities",
        weights=F.sum("n_pages"),
    )
    parallelism = articles.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil((metrics["weights"] or 0) / BLOCK_WEIGHTS))
    term_counts = count_elements(articles, "terms", "term", "n_uses")
    vectors = (
        skew_join(term_counts, idf.drop("n_pages"), ["term"])
        .selectExpr("page_id", "term", "(1 + ln(n_uses)) * rarity AS weight")
        .repartition(n_blocks, "page_id")
        .groupBy("page_id")
        .agg(
            F.expr("bit_xor(xxhash64(term)) AS draw"),
            F.expr("collect_list(struct(term, weight)) AS entries"),
            F.expr("sqrt(sum(weight * weight)) AS length"),
        )
        .selectExpr(
            f"pmod(hash(page_id), {n_blocks}) AS block",
            "page_id",
            "draw",
            "entries.term AS terms",
            "entries.weight AS weights",
            "length",
        )
    )
    return _PageVectors(
        materialize_bucketed(vectors, "vectors", n_blocks, ["block"]), n_blocks
    )


def _assign_block(
    block: pa.Scalar, pages: pa.Table, centroids: pa.Table, norms: list[float]
) -> pa.Table:
    """Assign the pages of one block to their nearest centroids.

    Returns one row per page with its ``cluster``, then one row per term with per-cluster sums.
    """
    centroid_cols = _get_centroid_columns(len(norms))
    terms = pc.list_flatten(pages["terms"]).combine_chunks().dictionary_encode()
    vocabulary = terms.dictionary
    term_idx = terms.indices.to_numpy()
    page_idx = np.repeat(
        np.arange(len(pages)), pc.list_value_length(pages["terms"]).to_numpy()
    )
    weights = (
        pc.list_flatten(pages["weights"]).to_numpy()
        / pages["length"].to_numpy()[page_idx]
    )

    centroids = centroids.take(
        pc.index_in(vocabulary, centroids["term"].combine_chunks())
    )
    dot_products = [
        np.bincount(
            page_idx, weights * centroids[name].fill_null(0).to_numpy()[term_idx]
        )
        for name in centroid_cols
    ]
    # Round off summation-order noise and break ties by hash, so identical vectors share a cluster.
    similarity = np.round(np.column_stack(dot_products) / norms, 10)
    tiebreakers = pc.list_flatten(pages["luck"]).to_numpy().reshape(similarity.shape)
    clusters = np.lexsort((tiebreakers, similarity))[:, -1]

    sums = np.zeros((len(centroid_cols), len(vocabulary)))
    np.add.at(sums, (clusters[page_idx], term_idx), weights)
    per_page = {"page_id": pages["page_id"], "cluster": clusters.astype(np.int32)}
    per_term = {"block": pa.repeat(block, len(vocabulary)), "term": vocabulary}
    tables = pa.table(per_page), pa.table(per_term | dict(zip(centroid_cols, sums)))
    return pa.concat_tables(tables, promote_options="default")


def _assign_clusters(
    vectors: _PageVectors, centroids: _Centroids, state: IterationState
) -> tuple[DataFrame, DataFrame]:
    """Assign each page to the ``cluster`` whose centroid has the highest cosine similarity.

    Also returns the partial sums for the new centroids, per ``block`` and ``term``.
    """
    norms = centroids.lengths
    centroid_cols = _get_centroid_columns(len(norms))
    tiebreakers = ", ".join(f"xxhash64(draw, {c})" for c in range(len(centroid_cols)))
    pages = vectors.rows.selectExpr("*", f"array({tiebreakers}) AS luck")
    block_centroids = centroids.rows.selectExpr(
        "explode(blocks) AS block", "term", *centroid_cols
    )
    sums_schema = ", ".join(f"{name} double" for name in centroid_cols)
    assigned, _ = state.save(
        pages.groupBy("block")
        .cogroup(block_centroids.groupBy("block"))
        .applyInArrow(
            lambda key, pages, centroids: _assign_block(
                key[0], pages, centroids, norms
            ),
            f"page_id bigint, cluster int, block int, term string, {sums_schema}",
        )
    )
    return (
        assigned.filter("term IS NULL").select("page_id", "cluster"),
        assigned.filter("term IS NOT NULL").select("block", "term", *centroid_cols),
    )


def _aggregate_centroids(
    partial_sums: DataFrame, blocks_expr: str, n_topics: int, state: IterationState
) -> _Centroids:
    """Merge ``partial_sums`` into centroids. ``blocks_expr`` lists the blocks needing each term."""
    centroid_cols = _get_centroid_columns(n_topics)
    centroids, norms = state.save(
        partial_sums.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in centroid_cols),
            F.expr(f"{blocks_expr} AS blocks"),
        ),
        **{name: F.expr(f"sqrt(sum({name} * {name}))") for name in centroid_cols},
    )
    return _Centroids(centroids, [norms[name] or 1.0 for name in centroid_cols])


def _init_centroids(
    vectors: _PageVectors, n_topics: int, seed: int, state: IterationState
) -> _Centroids:
    """Seed centroids from pseudo-random pages with distinct term sets, replicated to all blocks."""
    random_order = F.xxhash64("draw", F.lit(seed))
    distinct_pages = vectors.rows.groupBy("draw").agg(F.min("page_id").alias("page_id"))
    seed_ids = [
        row.page_id for row in distinct_pages.orderBy(random_order).take(n_topics)
    ]
    position = F.array_position(F.lit(seed_ids).cast("array<bigint>"), F.col("page_id"))
    indexed_cols = enumerate(_get_centroid_columns(n_topics))
    seed_weights = (
        vectors.rows.filter(F.col("page_id").isin(seed_ids))
        .select(
            (position - 1).alias("cluster"),
            "length",
            F.inline(F.arrays_zip("terms", "weights")),
        )
        .selectExpr("cluster", "terms AS term", "weights / length AS weight")
        .selectExpr(
            "term",
            *(f"if(cluster = {c}, weight, 0) AS {name}" for c, name in indexed_cols),
        )
    )
    return _aggregate_centroids(
        seed_weights, f"sequence(0, {vectors.n_blocks - 1})", n_topics, state
    )


def _run_kmeans(vectors: _PageVectors, n_topics: int, seed: int) -> _Clustering:
    """Run k-means from a pseudo-random initialization until it converges."""
    centroid_state = IterationState("centres")
    block_state = IterationState("assigned")
    assignment_state = IterationState("clusters")
    assignments, partial_sums = _assign_clusters(
        vectors, _init_centroids(vectors, n_topics, seed, centroid_state), block_state
    )
    assignments, _ = assignment_state.save(assignments)
    size_exprs = {str(c): F.count_if(F.col("previous") == c) for c in range(n_topics)}
    while True:
        previous = assignments.selectExpr("page_id", "cluster AS previous")
        centroids = _aggregate_centroids(
            partial_sums, "collect_list(block)", n_topics, centroid_state
        )
        assignments, partial_sums = _assign_clusters(vectors, centroids, block_state)
        assignments, metrics = assignment_state.save(
            assignments.join(previous, "page_id"),
            moved=F.expr("count_if(cluster != previous)"),
            **size_exprs,
        )
        if metrics["moved"] <= CONVERGENCE_TOLERANCE * sum(
            metrics[c] for c in size_exprs
        ):
            # Return the previous assignment: it is the one just checked against its own centroids.
            converged = assignments.selectExpr("page_id", "previous AS cluster")
            return _Clustering(converged, centroids, [metrics[c] for c in size_exprs])


def _cluster_with_restarts(vectors: _PageVectors, n_topics: int) -> _Clustering:
    """Run k-means, restarting with a new seed if a cluster is empty or holds most pages."""
    candidates = {}
    for seed in range(MAX_INIT_ATTEMPTS):
        clustering = _run_kmeans(vectors, n_topics, seed)
        sizes = clustering.sizes
        penalties = sizes.count(0), max(0, 2 * max(sizes) - sum(sizes)) * (n_topics > 2)
        if not any(penalties) or sum(sizes) < MIN_BALANCED_PAGES:
            return clustering
        candidates[penalties] = clustering
    warnings.warn(
        f"Each of {MAX_INIT_ATTEMPTS} starts left a topic empty or gave one most pages; the best is used. "
        "Most pages may be copies of a few.",
        stacklevel=3,
    )
    return candidates[min(candidates)]


def find_topics(articles: DataFrame, n_topics: int = N_TOPICS) -> TopicResult:
    """Cluster the output of ``words.tokenize_articles`` into topics.

    Pages that contain only terms found in every page (zero IDF) are excluded.
    """
    pages, centroids, _ = _cluster_with_restarts(
        _build_tfidf_vectors(articles), n_topics
    )
    weights = F.posexplode(F.array(*_get_centroid_columns(n_topics))).alias(
        "cluster", "weight"
    )
    rank_window = Window.partitionBy("cluster").orderBy(F.desc("weight"), "term")
    top_terms = (
        centroids.rows.select("term", weights)
        .filter("weight > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= N_TOPIC_TERMS)
        .groupBy("cluster")
        .agg(F.expr("sort_array(collect_list(struct(place, term))).term AS terms"))
    )
    sizes = pages.groupBy("cluster").agg(F.expr("count(*) AS n_pages"))
    return TopicResult(pages, sizes.join(top_terms, "cluster"))
