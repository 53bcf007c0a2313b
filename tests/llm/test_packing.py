import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagemill.llm import jobs, packing, tokens
from tests.llm import corpus
from tests.support import (
    assert_rows,
    frame,
    group_by,
    select_fields,
    records,
    table_rows,
)

histograms = st.lists(st.integers(0, 40), min_size=1, max_size=24).map(
    lambda counts: np.array([0, *counts])
)
fragments = st.sampled_from(
    [*"ab Z'\n\t.,1é×\xa0\x85\x1c日", "'s", "'ll", "  ", "<|endoftext|>"]
)


@cache
def vocabulary():
    path = tokens.resolve_vocabulary_path(jobs.BPE_VOCABULARY_FILE)
    return path, Tokenizer.from_file(path), tokens.BytePairEncoder(path)


def plain_ids(text):
    return vocabulary()[1].encode(text or "", add_special_tokens=False).ids


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 2], "<u4")
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()


def iter_sequence_lengths(packed_df):
    sequences = group_by(records(packed_df), lambda row: row.sequence_id)
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(select_fields(pieces, "offset length")))
        assert offsets == (0, *accumulate(lengths[:-1]))
        yield sum(lengths)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.none() | st.text() | st.lists(fragments).map("".join), max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids, offsets = vocabulary()[2].encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(plain_ids, texts)
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.BytePairEncoder(tokens.resolve_vocabulary_path("word_bpe_49k.json"))


@settings(deadline=None)
@given(histograms)
def test_pattern_counts_satisfy_nnls_optimality_conditions(histogram):
    patterns = packing.enumerate_exact_patterns(histogram)
    pattern_counts = packing.fit_pattern_counts(patterns, histogram)
    matrix = (patterns[:, :, None] == np.arange(1, len(histogram))).sum(axis=1)
    neg_gradient = matrix @ (histogram[1:] - pattern_counts @ matrix)
    assert (patterns.sum(axis=1) == len(histogram) - 1).all() and (
        pattern_counts >= 0
    ).all()
    assert (neg_gradient < 0.1 + 1e-6).all() and np.allclose(
        neg_gradient[pattern_counts > 0], 0, atol=1e-6
    )


@settings(deadline=None)
@given(histograms)
def test_layouts_contain_every_piece_exactly_once(histogram):
    packed_counts = Counter()
    for layout in packing.plan_layouts(histogram):
        assert (
            0
            <= layout.free
            == len(histogram) - 1 - sum(length * count for length, count in layout.runs)
        )
        for length, count in layout.runs:
            packed_counts[length] += count * layout.n_sequences
    assert packed_counts == Counter(dict(enumerate(histogram)))


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.zeros(101, np.int64)
    # Best-fit packing alone pairs the 40-token pieces and needs seven billion sequences.
    histogram[[40, 30]] = 6 * 10**9, 12 * 10**9
    assert (
        sum(layout.n_sequences for layout in packing.plan_layouts(histogram))
        == 6 * 10**9
    )


def test_job_packs_all_tokens_with_high_utilization(spark, sample_dir):
    packed_df = jobs.packed_pieces(spark, sample_dir)
    pieces = reference_pieces(
        select_fields(table_rows(sample_dir, "documents"), "doc_id text"), 1024
    )
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*p[:4], zlib.crc32(p[4])) for p in pieces],
    )
    lengths = list(iter_sequence_lengths(packed_df))
    assert max(lengths) <= 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_edge_case_documents_round_trip_through_packing(spark, cluster_plans):
    pieces_df = tokens.tokenize_into_pieces(
        corpus.make_documents_df(spark, corpus.EDGE_CASE_DOCUMENTS), vocabulary()[0], 64
    )
    packed_df = packing.pack_pieces(corpus.with_conflicting_columns(pieces_df), 64)
    assert (
        corpus.preserves_conflicting_columns(packed_df)
        and max(iter_sequence_lengths(packed_df)) == 64
    )
    actual = Counter(
        (doc_id, row.ids[4 * start : 4 * stop])
        for row in records(packing.assemble_sequences(packed_df))
        for doc_id, start, stop in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    )
    assert actual == Counter(
        (p[0], p[4]) for p in reference_pieces(corpus.EDGE_CASE_DOCUMENTS, 64)
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(
            frame(spark, [(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
