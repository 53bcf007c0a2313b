from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pagemill.llm import jobs, pieces
from pagemill.llm.pieces import SentencePieceCodec, PieceVocabulary
from pagemill.llm.tokens import resolve_vocabulary_path
from tests.llm import corpus
from tests.support import assert_rows, frame, select_fields, records, table_rows


@cache
def models():
    path = resolve_vocabulary_path(jobs.SENTENCEPIECE_MODEL_FILE)
    return PieceVocabulary(path), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(spark):
    return SentencePieceCodec(
        spark, resolve_vocabulary_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )


def iter_segmentations(text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if piece_id := models()[1].piece_to_id(text[:length]):
            yield from ((piece_id, *rest) for rest in iter_segmentations(text[length:]))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text() | st.text(" ▁a\n<s>é🧵"), max_size=5),
    st.integers(0, 99),
)
@example(["\x80", "é"], 0)
def test_round_trip_is_lossless_for_arbitrary_text(texts, seed):
    vocabulary, processor = models()
    encoded = vocabulary.sample(
        pa.array(texts, pa.string()), np.arange(len(texts)) + seed, 0.1
    )
    assert vocabulary.decode(encoded) == texts
    for ids, text in zip(encoded.to_pylist(), texts):
        assert not text or processor.decode(ids) == text


@pytest.mark.parametrize("smoothing", [0.0, 0.2])
def test_segmentations_are_sampled_in_proportion_to_weight(smoothing):
    vocabulary = models()[0]
    n_samples = 40_000
    paths = list(iter_segmentations("▁the▁in"))
    weights = np.exp(
        [smoothing * vocabulary.log_probabilities[list(p)].sum() for p in paths]
    )
    seeds = np.random.default_rng(0).integers(2**63, size=n_samples)
    encoded = vocabulary.sample(pa.array(["the in"] * n_samples), seeds, smoothing)
    path_counts = Counter(map(tuple, encoded.to_pylist()))
    assert set(path_counts) <= set(paths)
    assert np.allclose(
        [path_counts[p] / n_samples for p in paths], weights / weights.sum(), atol=0.01
    )


def test_long_word_sampling_is_independent_of_lockstep_threshold(monkeypatch):
    texts = [
        "x" * 900,
        " " * 500,
        "ab" * 300 + " so " + "яя" * 200,
        "é🧵" * 50,
        corpus.generate_text(1, 99),
    ]
    samples = []
    for threshold in (0, pieces.LOCKSTEP_WORD_BYTES, 10**6):
        monkeypatch.setattr(pieces, "LOCKSTEP_WORD_BYTES", threshold)
        samples.append(models()[0].sample(pa.array(texts * 2), np.arange(10), 0.5))
    assert (
        samples[0] == samples[1] == samples[2]
        and models()[0].decode(samples[0]) == texts * 2
    )


def test_sampling_depends_on_key_and_seed_but_not_on_partitioning(spark, codec):
    documents_df = corpus.make_documents_df(
        spark, [(n, corpus.generate_text(n % 3, 200)) for n in range(30)]
    )
    baseline = select_fields(
        records(codec.encode(documents_df.coalesce(1))), "doc_id ids"
    )
    assert_rows(codec.encode(documents_df.repartition(7)), baseline)
    reseeded = select_fields(records(codec.encode(documents_df, seed=1)), "doc_id ids")
    assert len({tuple(ids) for _, ids in baseline + reseeded}) == 60


def test_edge_case_documents_round_trip(spark, codec):
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.EDGE_CASE_DOCUMENTS)
    )
    decoded_df = codec.decode(codec.encode(documents_df))
    assert corpus.preserves_conflicting_columns(decoded_df)
    assert_rows(decoded_df.select("doc_id", "text"), corpus.EDGE_CASE_DOCUMENTS)


def test_decode_skips_control_and_invalid_ids(spark, codec):
    ids = [
        1,
        None,
        -7,
        10**6,
        *models()[1].encode("so"),
        models()[1].piece_to_id("<0xFF>"),
        2,
    ]
    assert codec.decode(frame(spark, [(ids,)], "ids array<int>")).first().text == "so�"


def test_job_output_decodes_with_sentencepiece(spark, sample_dir):
    texts = dict(select_fields(table_rows(sample_dir, "documents"), "doc_id text"))
    rows = records(jobs.sampled_pieces(spark, sample_dir))
    assert {row.doc_id: models()[1].decode(row.ids) for row in rows} == texts
    assert all(row.is_lossless and row.n_pieces == len(row.ids) for row in rows)
