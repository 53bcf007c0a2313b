"""Physical plan tests for shuffles, join strategies and pushdown, which results alone don't show."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pagemill.plans import archives, indexes, lines, links, pages, store, transfers
from pagemill.plans.ingest import Ledger, Loader
from pagemill.sources.tables import read_table


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def capture_plan(job):
        job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_plan_operators(plan):
    return set(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))


@pytest.fixture
def plans_of_all_steps(monkeypatch, capsys):
    """Return a function that runs a job and captures the plans of its writes and its result."""

    def wrap_with_explain(write):
        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain("formatted")
            return write(writer, *args, **kwargs)

        return explain_and_write

    for method_name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            wrap_with_explain(getattr(DataFrameWriter, method_name)),
        )

    def capture_plans(job, *args):
        job(*args).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


def load_all(spark, data_dir, folder):
    archives.stage_archives(
        read_table(spark, data_dir, "archive_files"), f"{folder}/staging"
    )
    ledger = Ledger(spark, f"{folder}/ledger")
    return Loader(spark, f"{folder}/store", f"{folder}/staging", ledger).load_staged()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (archives.flatten_archives, []),
        (archives.read_archive_lines, []),
        (load_all, ["name"]),
        (
            lambda spark, data_dir, _: lines.frame_page_lines(spark, data_dir),
            ["block_hash"],
        ),
        # Only fragments of pages that span blocks are shuffled by archive and page.
        (lines.write_page_parts, ["block_hash", "archive", "name"]),
    ],
)
def test_text_columns_are_shuffled_only_when_required(
    spark, odd_dir, tmp_path, cluster_plans, plans_of_all_steps, job, expected
):
    plans = plans_of_all_steps(job, spark, odd_dir, str(tmp_path))
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: \w+\((\w+)", plans
    )
    has_text = re.compile(
        r"\b(text|record|page|line|value)#|(block_hash|page_no)#.*\bbuf#"
    ).search
    assert [
        first_key for columns, first_key in exchanges if has_text(columns)
    ] == expected
    assert "BroadcastExchange" not in plans


def test_page_vectors_are_shuffled_only_during_construction(
    spark, odd_dir, tmp_path, cluster_plans, plans_of_all_steps
):
    plans = plans_of_all_steps(pages.page_topic_clusters, spark, odd_dir, str(tmp_path))
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: \w+\((\w+)", plans
    )
    has_vectors = re.compile(r"(?=.*\bpage_id#).*\b(term|weight)s?#").match
    assert [key for columns, key in exchanges if has_vectors(columns)] == [
        "term",
        "page_id",
    ]
    assert "BroadcastExchange" not in plans


@pytest.mark.parametrize("job", [pages.parse_page_fields, pages.search_pages])
def test_stored_lines_are_read_without_shuffle(plan_of, cluster_plans, job):
    operators = extract_plan_operators(plan_of(job))
    assert "Scan" in operators and not operators & {
        "Exchange",
        "BatchEvalPython",
        "MapInArrow",
    }


@pytest.mark.parametrize(
    "job",
    [
        indexes.id_range_overlaps,
        indexes.locate_pages,
        lines.flatten_dump_lines,
        links.page_links,
        transfers.wrong_size_downloads,
    ],
)
def test_large_inputs_use_sort_merge_join_without_broadcast(
    plan_of, cluster_plans, job
):
    operators = extract_plan_operators(plan_of(job))
    assert "SortMergeJoin" in operators
    assert not operators & {
        "BroadcastExchange",
        "BroadcastNestedLoopJoin",
        "CartesianProduct",
    }


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(store.store_part_audit)
    assert "StringStartsWith(path,/store/)" in plan
    assert "ReadSchema: struct<path:string,is_dir:boolean,length:bigint>" in plan
