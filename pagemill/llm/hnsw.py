"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Based on Malkov and Yashunin (2018). The index is a table with one row per node, and each node's
neighbours on all layers are stored in one flat array, so it can be persisted like any other table.
Spark builds the shards independently, runs every query block against every shard, and merges the
per-shard results.

Within a task, searches and node insertions are batched, so each step is one vectorized array
operation rather than a Python loop over nodes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.batches import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
)
from pagemill.llm.vectors import (
    BLOCK_VALUES,
    SHARD_VALUES,
    TopLists,
    StoredVectors,
    as_matrix,
    select_finite_vectors,
    search_shards,
    materialize_vectors,
)
from pagemill.scratch import frees_scratch, materialize

# Links created per layer for a new node (M in the paper). The bottom layer allows twice as many.
MAX_NEIGHBOURS = 16
EF_CONSTRUCTION = 64
EF_SEARCH = 256
# Number of beam candidates expanded in each search step.
NODES_PER_STEP = 4
# Memory budget for the visited flags and gathered vectors of one batch of searches.
SEARCH_BATCH_BYTES = 32 << 20

INDEX_SCHEMA = """
    shard int, dims int, node int, vec_ids array<bigint>, vector array<double>, level int,
    neighbours array<int>"""

_NO_NODE = -1


def _top_n_by_score(
    nodes: np.ndarray, scores: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


class HnswGraph:
    """HNSW graph for one shard. Nodes are ordered by descending level, so each layer is a prefix."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, links: int):
        self.points = (vectors / np.abs(vectors).max()).astype(np.float32)
        self.levels, self.links = levels, links
        self.layers = [
            np.full(
                ((levels >= layer).sum(), links if layer else 2 * links),
                _NO_NODE,
                np.int32,
            )
            for layer in range(levels[0] + 1)
        ]
        bytes_per_search = len(vectors) + 16 * NODES_PER_STEP * links * vectors.shape[1]
        self.lockstep = max(SEARCH_BATCH_BYTES // bytes_per_search, 1)

    def _places(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each layer with the indices of its links in the flat neighbour array."""
        starts = self.offsets()[:-1]
        for layer in self.layers:
            starts = starts[: len(layer)]
            yield layer, starts[:, None] + np.arange(layer.shape[1])
            starts = starts + layer.shape[1]

    def offsets(self) -> np.ndarray:
        """Return each node's offset in the flat neighbour array. Its bottom layer comes first."""
        return lengths_to_offsets((self.levels + 2) * self.links)

    def flatten(self) -> np.ndarray:
        flat_neighbours = np.empty(self.offsets()[-1], np.int32)
        for layer, indices in self._places():
            flat_neighbours[indices] = layer
        return flat_neighbours

    def restore(self, flat_neighbours: np.ndarray) -> None:
        for layer, indices in self._places():
            layer[:] = flat_neighbours[indices]

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, scores)

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search from each query's entry point. Return nodes and scores, best first."""
        nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        scores = self._scores(queries, nodes)
        is_open = nodes != _NO_NODE
        # The extra last column lets _NO_NODE (index -1) count as visited.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, _NO_NODE] = visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            slots_to_expand = np.argsort(~is_open[active], axis=1, kind="stable")[
                :, :NODES_PER_STEP
            ]
            discovered = []
            for slot in slots_to_expand.T:
                neighbours = np.where(
                    is_open[active, slot, None], links[nodes[active, slot]], _NO_NODE
                )
                discovered.append(
                    np.where(visited[active[:, None], neighbours], _NO_NODE, neighbours)
                )
                visited[active[:, None], neighbours] = True
                is_open[active, slot] = False
            new_nodes = -np.sort(-np.hstack(discovered), axis=1)
            new_nodes = new_nodes[:, : (new_nodes != _NO_NODE).sum(axis=1).max()]
            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], new_nodes)]
            )
            top_indices = np.argsort(-merged_scores, axis=1)[:, :beam_width]
            scores[active] = np.take_along_axis(merged_scores, top_indices, 1)
            nodes[active] = np.take_along_axis(
                np.hstack([nodes[active], new_nodes]), top_indices, 1
            )
            merged_is_open = np.hstack([is_open[active], new_nodes != _NO_NODE])
            is_open[active] = np.take_along_axis(merged_is_open, top_indices, 1)
        return nodes, scores

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
        """Select ``n`` neighbours from each row of candidates, which must be sorted best first.

        Prefer candidates that are closer to the node than to any previously selected candidate,
        so that links point in diverse directions. The nearest pruned candidates fill the rest.
        """
        points = self.points.take(nodes, axis=0)
        dominates = points @ points.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = nodes == _NO_NODE
        for rank in range(nodes.shape[1] - 1):
            remaining = slice(rank + 1, None)
            is_pruned[:, remaining] |= (
                dominates[:, rank, remaining] & ~is_pruned[:, [rank]]
            )
        return np.take_along_axis(
            nodes, np.argsort(is_pruned, axis=1, kind="stable")[:, :n], 1
        )

    def _link_back(self, links: np.ndarray, batch: np.ndarray) -> None:
        """Add reverse links to the batch's nodes, pruning neighbour lists that overflow."""
        sources = batch.repeat(links.shape[1])
        targets = links[batch].ravel()
        sources = sources[targets != _NO_NODE]
        targets = targets[targets != _NO_NODE]
        is_new = (links[targets] != sources[:, None]).all(axis=1)
        sources = sources[is_new][np.argsort(targets[is_new], kind="stable")]
        targets, counts = np.unique(targets[is_new], return_counts=True)
        starts = lengths_to_offsets(counts)[:-1]
        max_degree = links.shape[1]
        # Process incoming links in rounds, so that hub nodes do not widen every padded row.
        for offset in range(0, counts.max(initial=0), self.links):
            pending = np.flatnonzero(counts > offset)
            pending = pending[np.argsort(counts[pending], kind="stable")]
            for chunk in np.array_split(pending, len(pending) // self.lockstep + 1):
                n_incoming = np.minimum(counts[chunk] - offset, self.links)
                incoming = np.full((len(chunk), n_incoming.max()), _NO_NODE, np.int32)
                indices = segment_ids(n_incoming), concat_ranges(
                    np.zeros_like(n_incoming), n_incoming
                )
                incoming[indices] = sources[
                    concat_ranges(starts[chunk] + offset, n_incoming)
                ]
                chunk_targets = targets[chunk]
                nodes = -np.sort(-np.hstack([links[chunk_targets], incoming]), axis=1)
                links[chunk_targets] = nodes[:, :max_degree]
                overflows = nodes[:, max_degree] != _NO_NODE
                chunk_targets = chunk_targets[overflows]
                nodes = nodes[overflows]
                ranked = _top_n_by_score(
                    nodes,
                    self._scores(self.points[chunk_targets], nodes),
                    2 * max_degree,
                )
                links[chunk_targets] = self._diverse(*ranked, max_degree)

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        """Insert consecutive nodes of one level, linking them to earlier nodes and each other."""
        points = self.points[batch]
        entry_points = np.zeros(len(batch), np.int32)
        is_earlier = np.tri(len(batch), k=-1, dtype=bool)
        pairwise_scores = np.where(is_earlier, points @ points.T, -np.inf)
        peers, peer_scores = _top_n_by_score(
            np.where(is_earlier, batch, _NO_NODE), pairwise_scores, beam
        )
        for layer, links in reversed(list(enumerate(self.layers))):
            is_in_layer = layer <= self.levels[batch[0]]
            nodes, scores = self._search_layer(
                links, points, entry_points, beam if is_in_layer else 1
            )
            entry_points = nodes[:, 0]
            if is_in_layer:
                candidates = np.hstack([nodes, peers]), np.hstack([scores, peer_scores])
                neighbours = self._diverse(
                    *_top_n_by_score(*candidates, beam), self.links
                )
                links[batch, : neighbours.shape[1]] = neighbours
                self._link_back(links, batch)

    def build(self, beam: int) -> None:
        start = 1
        while start < len(self.points):
            stop = min(start + self.lockstep, len(self.layers[self.levels[start]]))
            self._insert(np.arange(start, stop, dtype=np.int32), beam)
            start = stop
        # Link the bottom layer into a ring, so pruning cannot leave a node unreachable.
        bottom_layer = self.layers[0]
        successors = np.roll(np.arange(len(self.points)), -1)
        needs_ring_link = (bottom_layer != successors[:, None]).all(axis=1)
        bottom_layer[needs_ring_link, -1] = successors[needs_ring_link]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the nodes in each query's final beam. Pass at most ``lockstep`` queries."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        entry_points = np.zeros(len(queries), np.int32)
        for links in self.layers[:0:-1]:
            entry_points = self._search_layer(links, queries, entry_points, 1)[0][:, 0]
        return self._search_layer(self.layers[0], queries, entry_points, beam)[0]


def _build_shard(links: int, beam: int, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["vector"])
    # Deduplicate identical vectors into one node. Separate nodes would link only to each other.
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, first_indices, group_ids, counts = np.unique(vector_bytes, True, True, True)
    ids_by_node = pa.ListArray.from_arrays(
        lengths_to_offsets(counts), ids[np.argsort(group_ids, kind="stable")]
    )
    # Derive levels from a hash of the ids, so a retried task builds the same graph.
    uniform_draws = (
        (splitmix64(ids[first_indices].astype(np.uint64) + GOLDEN_GAMMA) >> 11) + 1
    ) / 2.0**53
    order = np.argsort(uniform_draws, kind="stable")
    levels = (-np.log(uniform_draws[order]) / np.log(links)).astype(np.int32)
    graph = HnswGraph(vectors[first_indices[order]], levels, links)
    graph.build(beam)
    node_rows = shard.take(first_indices[order])
    columns = {
        "shard": node_rows["shard"],
        "dims": node_rows["dims"],
        "node": np.arange(len(node_rows), dtype=np.int32),
        "vec_ids": ids_by_node.take(order),
        "vector": node_rows["vector"],
        "level": levels,
        "neighbours": pa.ListArray.from_arrays(graph.offsets(), graph.flatten()),
    }
    return pa.table(columns)


def _search_shard(
    k: int, beam: int, shard: pa.Table, query_ids: np.ndarray, queries: np.ndarray
) -> TopLists:
    shard = shard.sort_by("node")
    vectors = as_matrix(shard["vector"])
    levels = shard["level"].to_numpy()
    flat_neighbours = pc.list_flatten(shard["neighbours"]).to_numpy()
    graph = HnswGraph(vectors, levels, len(flat_neighbours) // (levels + 2).sum())
    graph.restore(flat_neighbours)
    ids = pc.list_flatten(shard["vec_ids"]).to_numpy()
    counts = pc.list_value_length(shard["vec_ids"]).to_numpy()
    starts = lengths_to_offsets(counts)[:-1]
    duplicate_ranks = np.arange(min(counts.max(), k + 1))

    batch_results = []
    for batch_start in range(0, len(queries), graph.lockstep):
        batch = slice(batch_start, batch_start + graph.lockstep)
        nodes = graph.search(queries[batch], min(max(beam, k + 1), len(vectors)))
        scores = np.einsum("qnd,qd->qn", vectors[nodes], queries[batch])
        candidates = []
        for rank in duplicate_ranks:
            vec_ids = ids[np.minimum(starts[nodes] + rank, len(ids) - 1)]
            is_valid = (
                (nodes != _NO_NODE)
                & (rank < counts[nodes])
                & (vec_ids != query_ids[batch, None])
            )
            candidates.append(TopLists(vec_ids, scores, is_valid))
        batch_results.append(TopLists.merged(candidates, k))
    return TopLists(*map(np.concatenate, zip(*batch_results)))


def _prepare_vectors(df: DataFrame) -> StoredVectors:
    finite_df = select_finite_vectors(df).withColumn(
        "vector", F.col("vector").cast("array<double>")
    )
    return materialize_vectors(finite_df.filter("exists(vector, x -> x != 0)"))


@frees_scratch
def build_index(
    vectors: DataFrame,
    links: int = MAX_NEIGHBOURS,
    beam: int = EF_CONSTRUCTION,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Build an HNSW index from ``vec_id`` and ``vector``. The result has ``INDEX_SCHEMA``.

    Rows with a null id or a null, empty, zero or non-finite vector are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    stored_vectors = _prepare_vectors(vectors)
    shards = stored_vectors.dealt(
        stored_vectors.n_shards(shard_values), "shard"
    ).groupBy("shard", "dims")

    def build_shard_index(shard: pa.Table) -> pa.Table:
        return _build_shard(links, beam, shard)

    return materialize(shards.applyInArrow(build_shard_index, INDEX_SCHEMA), "index")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = EF_SEARCH,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are double-precision inner products of the original vectors, with ties broken by the
    smaller id. A query never matches its own id or a vector of a different dimension. Queries are
    filtered and deduplicated as in ``build_index``. A wider ``beam`` increases recall and cost.
    """
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    search_fn = partial(_search_shard, k, beam)
    return search_shards(
        index, n_shards, _prepare_vectors(queries), search_fn, k, block_values
    )
