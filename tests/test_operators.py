"""Operator tests, configured so that small inputs exercise the large-input code paths."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from pagemill.operators import (
    discovery,
    forecasts,
    framing,
    graphs,
    id_ranges,
    sketches,
    slots,
)
from pagemill.operators.history import OfferHistory
from pagemill.operators.page_table import PageTable
from pagemill.operators.running import (
    last_preceding,
    max_preceding,
    add_running_aggregates,
    sum_preceding,
    sum_over_partition,
)
from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize
from pagemill.session import with_settings
from pagemill.sources.stored_table import StoredTable
from tests import odd_tables
from tests.plain import dumps
from tests.plain import graphs as plain_graphs
from tests.support import assert_rows, frame, select_fields, records


def collect_tuples(df):
    return [tuple(vars(row).values()) for row in records(df)]


@pytest.mark.parametrize("block_lines", [1, 7])
def test_framing_is_independent_of_block_size(spark, odd_dir, block_lines):
    lines_df = frame(spark, odd_tables.TABLES["dump_lines"], "dump_lines")
    pages_df = framing.flatten_lines(lines_df, block_lines).drop("n_pages")
    assert_rows(pages_df, dumps.numbered(dumps.dump_pages(odd_dir)))
    for operator in (framing.frame_lines, framing.page_sizes, framing.audit_framing):
        assert_rows(operator(lines_df, block_lines), collect_tuples(operator(lines_df)))


@pytest.mark.parametrize("bucket", [None, "place div 10"])
def test_running_aggregates_span_buckets(spark, cluster_plans, bucket):
    rng = random.Random(1)
    values = [None] * 30 + [-3, 1, 8]
    rows = [(rng.choice("aaab"), i, rng.choice(values)) for i in range(400)]
    result_df = add_running_aggregates(
        frame(spark, rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        bucket,
        total=sum_preceding("value"),
        greatest=max_preceding("value"),
        latest=last_preceding("value"),
        n_of_key=sum_over_partition("1"),
    )
    expected = []
    for key, position, value in rows:
        preceding = [v for k, _, v in rows[:position] if k == key and v is not None]
        latest = preceding[-1] if preceding else None
        aggregates = (
            sum(preceding),
            max(preceding, default=None),
            latest,
            sum(row[0] == key for row in rows),
        )
        expected.append((key, position, value, *aggregates))
    assert_rows(result_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, cluster_plans, how):
    keys = ["hot"] * 300 + ["unmatched"] * 100 + [None] * 100 + ["cold", "rare"]
    fact_df = frame(
        spark, [(key, i) for i, key in enumerate(keys)], "key string, id int"
    )
    dim_df = frame(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), ("x", 4)], "key string, n int"
    )
    joined_df = skew_join(fact_df, dim_df, ["key"], how, rows_per_salt=10)
    assert_rows(joined_df, collect_tuples(fact_df.join(dim_df, "key", how)))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert (
        max(row.count for row in records(partition_counts_df)) < joined_df.count() / 2
    )


def test_materialize_writes_few_files_for_small_table_with_many_partitions(
    spark, cluster_plans
):
    session = with_settings(spark, {"spark.sql.shuffle.partitions": 40})
    materialized_df = materialize(
        session.range(1_000).groupBy(F.expr("id % 500 AS key")).count(), "counts"
    )
    assert len(materialized_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert_rows(materialized_df, [(key, 2) for key in range(500)])


def make_range_archives_df(spark, n_ranges, first_id_expr, last_id_expr):
    archive_expr = f"format_string('a%d.xml-p%dp%d.bz2', id, {first_id_expr}, {last_id_expr}) AS archive"
    return spark.range(n_ranges).selectExpr(
        archive_expr, "1L AS size_bytes", "'' AS url"
    )


def test_find_overlaps_does_not_broadcast_large_exploded_side(spark, capsys):
    manifest_df = make_range_archives_df(
        spark, 300_000, "id * 999983", "id * 999983 + 999982"
    )
    id_ranges.find_overlaps(manifest_df).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_find_overlaps_distributes_identical_ranges_across_partitions(
    spark, cluster_plans
):
    pairs_df = id_ranges.find_overlaps(
        make_range_archives_df(spark, 2_000, "5L", "90L")
    )
    partition_counts = [
        row.count for row in records(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_counts) == 2_000 * 1_999 // 2 > 2 * max(partition_counts)


def test_contiguous_slot_assignment_balances_archives(spark):
    archives_df = spark.range(10).selectExpr("id", "string(id) AS archive")
    counts_df = slots.members(
        slots.assign_contiguous_slots(archives_df, ["id"])
    ).select("slot", "n_archives")
    assert_rows(counts_df, enumerate([2, 3, 2, 3]))
    single_archive_df = slots.members(
        slots.assign_contiguous_slots(archives_df.filter("id = 7"), ["id"])
    )
    assert_rows(single_archive_df, [(0, 0, []), (1, 0, []), (2, 0, []), (3, 1, ["7"])])


def test_connected_components_span_partitions(spark):
    rng = random.Random(2)
    edges = [*pairwise(range(100)), *((150, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    edges_df = frame(spark, edges, "src bigint, dst bigint")
    components_df = graphs.connected_components(
        spark.range(400), edges_df, local_edges=25
    )
    assert_rows(components_df, plain_graphs.components(range(400), edges))


def test_shortest_paths_break_ties_by_smallest_branch_id(spark):
    rng = random.Random(6)
    edges = [
        (0, 1),
        (0, 2),
        (0, 3),
        (7, 0),
        *pairwise([3, *range(100, 106)]),
        (200, 201),
    ]
    edges += [(rng.randrange(1, 40), rng.randrange(1, 40)) for _ in range(130)]
    children = plain_graphs.build_adjacency_list(edges)
    distances = {
        branch: plain_graphs.compute_distances(branch, children)
        for branch in children[0]
    }
    expected = []
    for node, depth in plain_graphs.compute_distances(0, children).items():
        branches = [
            branch for branch in distances if distances[branch].get(node) == depth - 1
        ]
        expected.append((node, depth, min(branches, default=None)))
    edges_df = frame(spark, rng.sample(edges, len(edges)), "src bigint, dst bigint")
    assert_rows(graphs.shortest_paths(spark.range(1), edges_df), expected)


def test_page_rank_matches_reference_on_partitioned_graph(spark):
    rng = random.Random(8)
    edges = {
        (rng.randrange(60), rng.choice([0, rng.randrange(90)])) for _ in range(200)
    }
    edges = [(src, dst) for src, dst in sorted(edges) if src != dst] + [
        (95, 96),
        (96, 95),
        (97, 95),
    ]
    edges_df = frame(spark, edges, "src bigint, dst bigint")
    scores_df = graphs.page_rank(spark.range(100), edges_df)
    assert_rows(
        scores_df, plain_graphs.page_rank(set(range(100)), edges), tolerance=1e-8
    )


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain = [(node, node - 1, node == 1) for node in range(1, 131)]
    cycle = [(node, 200 + (node + 1) % 7, False) for node in range(200, 210)]
    pointers_df = frame(
        spark, chain + cycle, "id bigint, next_id bigint, ended boolean"
    )
    resolved_df = graphs.resolve_chains(pointers_df)
    terminated_df = resolved_df.filter("ended").select("id", "next_id", "hops")
    assert_rows(terminated_df, [(node, 0, node) for node in range(1, 131)])
    assert resolved_df.filter("NOT ended").count() == len(cycle)


def test_finds_frequent_items_in_long_tailed_distribution(spark):
    rng = random.Random(3)
    items = [str(int(rng.paretovariate(0.25))) for _ in range(60_000)]
    items_df = frame(spark, [(item,) for item in items], "item string")
    estimates = dict(
        collect_tuples(
            sketches.find_frequent_items(
                items_df, "item", min_share=0.02, max_error=0.005
            )
        )
    )
    exact_counts = Counter(items)
    assert {item for item, n in exact_counts.items() if n >= 1200} <= estimates.keys()
    assert all(
        900 <= estimates[item] <= exact_counts[item] <= estimates[item] + 300
        for item in estimates
    )


def test_bloom_filter_has_low_false_positive_rate(spark, tmp_path):
    texts_df = spark.range(200_000).selectExpr(
        "id < 100000 AS known", "'text ' || id AS text"
    )
    bloom_filter = sketches.BloomFilterTable(spark, str(tmp_path))
    bloom_filter.build(texts_df.filter("known"), "text")
    hit_rates_df = (
        bloom_filter.probe(texts_df, "text", "maybe")
        .groupBy("known")
        .agg(F.expr("avg(int(maybe))"))
    )
    hit_rates = dict(collect_tuples(hit_rates_df))
    assert hit_rates[True] == 1 and hit_rates[False] < 0.005
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        <= 2.5 * 100_000
    )


def test_undecodable_responses_report_failure_reason(spark):
    responses_df = frame(spark, odd_tables.TABLES["index_pages"], "index_pages")
    undecodable_df = discovery.find_undecodable_responses(
        discovery.decode_responses(responses_df)
    )
    expected = {
        99: "no_body",
        7: "invalid_bytes",
        8: "invalid_bytes",
        9: "unsupported_charset",
    }
    assert_rows(undecodable_df.select("listing_id", "reason"), expected.items())


def test_history_merge_is_order_independent_and_idempotent(spark, tmp_path):
    responses_df = frame(spark, odd_tables.TABLES["index_pages"], "index_pages")
    offers_df = discovery.links_to_offers(discovery.parse_listings(responses_df))
    history = OfferHistory(spark, str(tmp_path))
    history.merge(offers_df.filter("listing_id NOT IN (2, 12)"))
    history.merge(offers_df.filter("listing_id IN (1, 2, 12)"))
    incremental_rows = collect_tuples(history.read())
    history.merge(offers_df)
    assert_rows(history.read(), incremental_rows)


def test_history_merge_recovers_from_interrupted_merge(spark, tmp_path, monkeypatch):
    responses_df = frame(spark, odd_tables.TABLES["index_pages"], "index_pages")
    offers_df = discovery.links_to_offers(discovery.parse_listings(responses_df))
    baseline, interrupted = (OfferHistory(spark, f"{tmp_path}/{name}") for name in "ab")
    baseline.merge(offers_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "overwrite", lambda *_: 1 / 0)
        interrupted.merge(offers_df.filter("listing_id < 4"))
    interrupted.merge(offers_df.filter("listing_id >= 4"))
    assert_rows(interrupted.read(), collect_tuples(baseline.read()))


def test_page_table_merge_is_idempotent(spark, tmp_path):
    table = PageTable(spark, str(tmp_path))
    lines_df = frame(spark, odd_tables.TABLES["stored_pages"], "stored_pages")
    assert table.merge(lines_df).count() == table.pages.read().count()
    pages = collect_tuples(table.pages.read())
    quarantined = collect_tuples(table.quarantine.read())
    assert table.merge(lines_df).count() == 0
    assert_rows(table.pages.read(), pages)
    assert_rows(table.quarantine.read(), quarantined)


def test_models_predict_null_without_training_data(spark):
    transfers_df = frame(spark, odd_tables.TABLES["transfers"], "transfers")
    early_cutoff = F.lit("2000-01-01").cast("timestamp")
    durations = records(forecasts.predict_durations(transfers_df, early_cutoff))
    assert set(select_fields(durations, "predicted_ms")) == {(None,)}
    assert set(
        select_fields(
            records(forecasts.predict_failures(transfers_df, early_cutoff)), "p_fail"
        )
    ) == {(None,)}


def test_page_count_forecast_uses_mean_when_sizes_are_equal(spark):
    training_df = frame(spark, [(50, 1), (50, 4)], "n_bytes bigint, n_records bigint")
    offers_df = frame(
        spark, [("a", 7), ("b", None)], "archive string, size_bytes bigint"
    )
    expected = [("a", 7, 0.0, 2.5, 2.5), ("b", None, 0.0, 2.5, None)]
    assert_rows(forecasts.predict_page_counts(training_df, offers_df), expected)
