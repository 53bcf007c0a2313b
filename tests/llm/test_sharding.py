import random
import zlib
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from pagemill.llm import jobs, sharding
from tests.llm import corpus
from tests.support import assert_rows, frame, group_by, records, table_rows

ROW_SCHEMA = "doc_id bigint, size bigint, group string"


def assert_shards_balanced(rows, n_shards):
    shards = group_by(rows, lambda row: row.shard)
    sizes = [row.size or 0 for row in rows]
    assert sorted(shards) == list(range(n_shards))
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(
            sum(row.size or 0 for row in shard_rows) - sum(sizes) / n_shards
        ) <= max(sizes)


def test_job_colocates_duplicate_texts_in_balanced_shards(spark, sample_dir):
    texts = {
        row.doc_id: row.text.encode() for row in table_rows(sample_dir, "documents")
    }
    result_df = jobs.document_shards(spark, sample_dir)
    expected = [
        (n, len(text) + 8, zlib.crc32(text), "bytes", None) for n, text in texts.items()
    ]
    assert_rows(result_df.drop("shard", "slot"), expected)
    assert_shards_balanced(rows := records(result_df), 24)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_handles_edge_case_rows_and_oversized_group(spark, cluster_plans, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_SALT", 10)
    rows = [(n, 10 + n % 7, "hot" if n % 3 == 0 else None) for n in range(300)]
    rows += [(None, None, "twins"), (7, 9, "twins"), (7, 9, "twins")]
    result_df = sharding.shard_documents(
        corpus.with_conflicting_columns(frame(spark, rows, ROW_SCHEMA)), 6
    )
    assert corpus.preserves_conflicting_columns(result_df)
    assert_rows(result_df.select("doc_id", "size", "group"), rows)
    assert_shards_balanced(sharded_rows := records(result_df), 6)
    assert (
        max(Counter(row.shard for row in sharded_rows if row.group == "hot").values())
        > 40
    )


def test_oversized_group_does_not_split_small_groups(spark):
    groups = ["hot"] * 3_000 + [None] * 3_000
    groups += [f"small {n}" for n in range(750) for _ in range(2 + n % 5)]
    rows = [
        (n, 10 if group == "hot" else 10 + n % 7, group)
        for n, group in enumerate(groups)
    ]
    assert_shards_balanced(
        sharded_rows := records(
            sharding.shard_documents(frame(spark, rows, ROW_SCHEMA))
        ),
        24,
    )
    shards_per_group = Counter(
        group for group, _ in {(row.group, row.shard) for row in sharded_rows}
    )
    assert {group for group, n_shards in shards_per_group.items() if n_shards > 1} == {
        "hot",
        None,
    }


def test_label_propagation_reduces_edge_cut_when_every_node_has_edges(spark):
    rng = random.Random(3)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(600) for _ in range(4)
    ]
    nodes_df = frame(spark, [(n, 1) for n in range(600)], "id bigint, size bigint")
    edges_df = frame(spark, [*edges, (1, 999), (None, 2)], "src bigint, dst bigint")
    shard_by_node = dict(
        sharding.assign_shards(nodes_df, edges_df, 4, max_iterations=6).collect()
    )
    assert len(shard_by_node) == 600 and all(
        147 <= n <= 153 for n in Counter(shard_by_node.values()).values()
    )
    # A random shard assignment cuts two thirds of these edges.
    assert sum(
        shard_by_node[src] != shard_by_node[dst] for src, dst in edges
    ) < 0.25 * len(edges)


@given(
    st.lists(st.tuples(*[st.integers(0, 3)] * 2, *[st.integers(1, 9)] * 2), max_size=30)
)
def test_selected_moves_keep_shard_loads_within_bounds(requests):
    moves = [
        sharding.MoveGroup(n, *move)
        for n, move in enumerate(requests)
        if move[0] != move[1]
    ]
    loads = [100, 100, 97, 110]
    for move in sharding.select_balanced_moves(moves, loads, 98, 103):
        loads[move.shard] -= move.size
        loads[move.target] += move.size
    assert all(
        low <= n <= high
        for low, n, high in zip([98, 98, 97, 98], loads, [103] * 3 + [110])
    )


def test_cyclic_moves_need_no_spare_capacity():
    moves = [sharding.MoveGroup(n, n, (n + 1) % 3, 5, 1) for n in range(3)]
    assert sharding.select_balanced_moves(moves, [10, 10, 10], 10, 10) == moves
