"""Tests for the corpus pipeline. The toxic text is synthetic."""

import pytest

import corpus_pipeline
from pagemill.llm import jobs
from pagemill.scratch import materialize
from tests.llm import corpus
from tests.llm.test_packing import reference_pieces
from tests.support import assert_rows, frame, select_fields, records

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
JOBS = [
    jobs.document_shards,
    jobs.packed_pieces,
    jobs.toxicity_scores,
    jobs.nearest_neighbours,
    jobs.repeated_passages,
    jobs.archived_pages,
    jobs.highest_products,
    jobs.sampled_pieces,
    jobs.near_duplicates,
    jobs.declared_licences,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("empty")
    for table_name, schema in TABLE_SCHEMAS.items():
        frame(spark, [], schema).write.parquet(f"{base_dir}/{table_name}.parquet")
    return str(base_dir)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_each_stage_processes_previous_stage_output(spark, empty_dir):
    passage = corpus.generate_text(50, 60)
    long_text = corpus.generate_text(51, 3_000)
    texts_by_id = {
        100: f"you idiot {passage}",
        101: f"{corpus.generate_text(52, 80)} {passage}",
        102: f"{passage}\nIts own end.",
        103: long_text,
        104: f"{long_text} more",
        105: corpus.generate_text(51, 20),
    }
    base_df = corpus.make_documents_df(
        spark, [*corpus.EDGE_CASE_DOCUMENTS, *texts_by_id.items()]
    )
    extra_columns = (
        "length(text) n_chars",
        "'mine' n_words",
        "'mine' score",
        "'mine' fingerprint",
    )
    documents_df = input_df = corpus.with_conflicting_columns(
        base_df.selectExpr("*", *extra_columns)
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_id in zip(filter_stages, [100, 104, 105], strict=True):
        documents_df = materialize(stage(spark, documents_df, empty_dir), "stage")
        del texts_by_id[dropped_id]
        assert (
            documents_df.dtypes == input_df.dtypes
            and corpus.preserves_conflicting_columns(documents_df)
        )
        assert {row.doc_id for row in records(documents_df)} & set(
            range(100, 200)
        ) == set(texts_by_id)
    texts_by_id[102] = "Its own end."
    remaining_df = documents_df.filter("doc_id BETWEEN 100 AND 200").select(
        "doc_id", "text", "n_chars", "n_words"
    )
    assert_rows(
        remaining_df, [(n, text, len(text), "mine") for n, text in texts_by_id.items()]
    )
    expected = reference_pieces(
        select_fields(records(documents_df), "doc_id text"), 1024
    )
    assert_rows(
        pack_stage(spark, documents_df, empty_dir).drop("sequence_id", "offset"),
        expected,
    )
