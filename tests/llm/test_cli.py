"""Tests for the LLM command-line interface. The toxic text and web page are synthetic."""

from itertools import count

import pytest

from pagemill.llm import cli, jobs
from pagemill.llm.tokens import resolve_vocabulary_path
from tests.llm import corpus
from tests.support import assert_rows, frame


@pytest.fixture
def stored(tmp_path):
    paths = (f"{tmp_path}/{index}" for index in count())

    def write_parquet(df):
        df.write.parquet(path := next(paths))
        return path

    return write_parquet


def run_command(command, input_path, *options):
    cli.main([command, input_path, f"{input_path}-{command}", *options])
    return f"{input_path}-{command}"


def test_commands_can_be_chained(spark, stored):
    text = corpus.generate_text(1, 40)
    rows = [
        (1, text),
        (2, text),
        (3, "you idiot"),
        (4, f"{corpus.generate_text(1, 13)} Its own."),
    ]
    path = stored(corpus.make_documents_df(spark, rows))
    for command in (
        "drop-toxic",
        "drop-near-duplicates",
        "cut-repeats",
        "scan-licences",
    ):
        path = run_command(command, path)
    for command in ("encode", "decode"):
        path = run_command(
            command,
            path,
            "--vocabulary",
            resolve_vocabulary_path(jobs.SENTENCEPIECE_MODEL_FILE),
        )
    assert_rows(
        spark.read.parquet(path).select("doc_id", "text"), [(1, text), (4, "Its own.")]
    )
    packed_path = run_command(
        "pack", path, "--vocabulary", resolve_vocabulary_path(jobs.BPE_VOCABULARY_FILE)
    )
    assert [
        sorted(row.doc_ids) for row in spark.read.parquet(packed_path).collect()
    ] == [[1, 4]]


@pytest.mark.parametrize("options", [[], ["--exact"]])
def test_search(spark, stored, options):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 3.0])]
    vectors_path = stored(frame(spark, rows, "vec_id bigint, vector array<double>"))
    output_path = run_command(
        "search", vectors_path, "--queries", vectors_path, "-k", "1", *options
    )
    assert_rows(
        spark.read.parquet(output_path).select("query_id", "vec_id"),
        [(1, 2), (2, 3), (3, 2)],
    )


def test_shards_are_balanced(spark, stored):
    rows = [(n, "text") for n in (0, 1, 2, 3, 4, None)]
    documents_path = stored(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    )
    links_path = stored(frame(spark, [(0, 1)], "src bigint, dst bigint"))
    shards_df = spark.read.parquet(
        run_command("shard", documents_path, "--links", links_path, "--shards", "2")
    )
    assert_rows(shards_df.groupBy("shard").count(), [(0, 3), (1, 3)])
    assert_rows(shards_df.select("doc_id", "text"), rows)
    assert corpus.preserves_conflicting_columns(shards_df)
    assert {path.split("/")[-2] for path in shards_df.inputFiles()} == {
        "shard=0",
        "shard=1",
    }


def test_warc_round_trip(spark, stored):
    page = (1, "http://example.org/", "<p>Hello</p>")
    pages_path = stored(frame(spark, [page], "page_id bigint, url string, html string"))
    captures_df = spark.read.parquet(
        run_command("read-warc", run_command("write-warc", pages_path))
    )
    assert_rows(
        captures_df.selectExpr("response.target_uri", "string(response.payload)"),
        [page[1:]],
    )
