"""All insults and misspellings in this module are synthetic test data."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagemill.llm import jobs, toxicity
from pagemill.llm.lexicon import TermAutomaton, max_edit_distance
from tests.llm import corpus
from tests.support import assert_rows, frame, select_fields, records, table_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
TOXIC_TEXTS = [
    "What an idiot.",
    "such a M0R0N",
    "you are stuuuuupid",
    "utterly worthles work",
    "shut up, id*ot",
    "what an id!ot",
    "get lost, you idiet",
    "what an idoit",
    "that was stuipd",
    "such a m.o.r.o.n.",
    "S-C-U-M",
    "what an i d i o t",
    "such a m o r o n",
    "plan b s.c.u.m x",
    "what an diiot",
    "you ídiot",
    "idiot，go",
    "❤\ufe0fscum🙂🙂",
    "ⓢⓒⓤⓜ",
    "an i\u200bd\u200di\u00adot",
    "what\u200ban\u200bidiot",
    'key = "abc" idiot and key = "def"',
    corpus.generate_text(1, 20_000) + " scum",
]
NON_TOXIC_TEXTS = [
    None,
    "",
    "The crash left a lower crown of scampi.",
    'The report says that the guest shouted "you idiot" and left.',
    "A dictionary entry for “moron” exists.",
    "The word idiot comes from Greek.",
    "> what a loser\nPlease keep it civil.",
    "a " * 5_000,
    "You get closer to boron with a b c.",
    "Call 105 337 or 7124 **** *",
    "See e.g. part 1.2.a of the U.S. x-y chart.",
    "The e\u00adclown\u00adery of it",
]


def edit_distance(left, right):
    """Return the minimum number of insertions, deletions, substitutions and adjacent swaps."""
    table = [list(range(len(right) + 1))]
    for i, a in enumerate(left, 1):
        prev_row, row = table[-1], [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
            if i > 1 and j > 1 and (a, b) == (right[j - 2], left[i - 2]):
                row[j] = min(row[j], table[-2][j - 2] + 1)
        table.append(row)
    return table[-1][-1]


@settings(deadline=None)
@given(
    st.sets(st.text("abc", min_size=1, max_size=10)),
    st.lists(st.text("abc", max_size=11)),
)
def test_automaton_matches_reference_edit_distance(terms, words):
    automaton = TermAutomaton(terms)
    edited = [
        f"{term[:n]}a{term[n + n_deleted :]}"
        for term in terms
        for n in (0, 2)
        for n_deleted in range(4)
    ]
    transposed = [
        t[:n] + t[n : n + 2][::-1] + t[n + 2 :]
        for t in [*terms, *edited]
        for n in (0, 3)
    ]
    for word in words + edited + transposed:
        candidates = [
            (edit_distance(word[1:], term[1:]), term)
            for term in terms
            if term[0] == word[:1]
        ]
        swapped_prefix_terms = [
            term for term in terms if len(term) > 1 and term[:2] == word[:2][::-1]
        ]
        candidates += [
            (1 + edit_distance(word[2:], term[2:]), term)
            for term in swapped_prefix_terms
        ]
        matches = [
            match for match in candidates if match[0] <= max_edit_distance(match[1])
        ]
        assert automaton.match(word) == min(matches, default=None)


def test_drops_abuse_but_keeps_quotations_and_similar_words(spark):
    rows = list(enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))
    filtered_df = toxicity.drop_toxic(corpus.make_documents_df(spark, rows))
    assert_rows(filtered_df, rows[len(TOXIC_TEXTS) :])


@pytest.mark.parametrize("n_clean, n_insults", [(15_000, 3), (75_000, 1), (190_000, 3)])
def test_detects_misspelled_and_isolated_insults_with_mostly_clean_labels(
    spark, n_clean, n_insults
):
    insults = ["idiot", "moron", "stupid", "pathetic", "clown", "loser"]
    filler = corpus.generate_text(0, 40)
    toxic_texts = [
        " ".join([filler, *insults[n % 4 :][:n_insults]]) for n in range(1_000)
    ]
    clean_df = spark.range(n_clean).selectExpr(
        "-1 - id AS doc_id", f"'{filler}' AS text"
    )
    train_df = corpus.make_documents_df(spark, list(enumerate(toxic_texts))).union(
        clean_df
    )
    labels_df = train_df.selectExpr("doc_id", "int(doc_id >= 0) AS toxic")
    model = toxicity.fit_toxicity_model(train_df, labels_df)

    padding = "plain text here " * 1_500
    cases = [
        (text, f"{padding}\n{text or ''}\n{padding}")
        for text in TOXIC_TEXTS + NON_TOXIC_TEXTS
    ]
    rows = list(enumerate(text for pair in cases for text in pair))
    filtered_df = toxicity.drop_toxic(corpus.make_documents_df(spark, rows), model)
    assert_rows(
        filtered_df.select("doc_id"),
        [(n,) for n in range(2 * len(TOXIC_TEXTS), len(rows))],
    )


def test_detects_insults_with_mostly_toxic_labels(spark):
    train_df = corpus.make_documents_df(spark, [(n, "plain text") for n in range(200)])
    labels_df = frame(spark, [(n, int(n >= 50)) for n in range(200)], LABEL_SCHEMA)
    model = toxicity.fit_toxicity_model(train_df, labels_df)
    assert_rows(
        toxicity.drop_toxic(
            corpus.make_documents_df(spark, list(enumerate(TOXIC_TEXTS))), model
        ),
        [],
    )


def test_terms_do_not_match_across_document_boundaries():
    texts = pa.array(["s.c.", "u.m", "s.c", ".u.m", "s.c.u.m"])
    _, terms = toxicity.ToxicityModel().features(texts)
    assert terms == [[], [], [], [], ["scum"]]


def test_job_precision_and_recall_on_held_out_labels(spark, large_dir):
    scores = records(jobs.toxicity_scores(spark, large_dir))
    labels = dict(select_fields(table_rows(large_dir, "labels"), "doc_id toxic"))
    assert len(scores) == len(table_rows(large_dir, "documents"))
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    true_pos, false_neg, false_pos = map(pairs.count, [(1, 1), (0, 1), (1, 0)])
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.9
    )


def test_learns_terms_but_not_from_duplicate_documents(spark, cluster_plans):
    clean_rows = [
        (n, corpus.generate_text(n, 60) + " the trush") for n in range(100, 300)
    ]
    toxic_rows = [
        (n, f"{corpus.generate_text(n, 30)} glorpish {corpus.generate_text(-n, 9)}")
        for n in range(300, 315)
    ]
    duplicate_rows = [(n, "an idiot with an umbrella here") for n in range(315, 340)]
    labels = [(n, int(n >= 300)) for n in range(100, 340)]
    labels += [(None, 1), (1, 1), (2, None), (300, 0)]
    train_df = corpus.make_documents_df(
        spark, clean_rows + toxic_rows + duplicate_rows + corpus.EDGE_CASE_DOCUMENTS
    )
    model = toxicity.fit_toxicity_model(train_df, frame(spark, labels, LABEL_SCHEMA))
    assert model.learned == {"glorpish"} and model.harmless == {"trush"}
    unseen_rows = [(1, "so gl0rpish"), (2, "my umbrella"), (3, "you trush")]
    assert_rows(
        toxicity.drop_toxic(corpus.make_documents_df(spark, unseen_rows), model),
        unseen_rows[1:],
    )


@pytest.mark.parametrize("labels", [[], [(7, 0)], [(7, 1)], [(1, 1), (2, 0)]])
def test_uninformative_labels_return_default_model(spark, labels):
    train_df = corpus.make_documents_df(spark, corpus.EDGE_CASE_DOCUMENTS)
    model = toxicity.fit_toxicity_model(train_df, frame(spark, labels, LABEL_SCHEMA))
    assert model == toxicity.ToxicityModel()


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.EDGE_CASE_DOCUMENTS)
    )
    filtered_df = toxicity.drop_toxic(documents_df.selectExpr("*", "'mine' AS score"))
    assert corpus.preserves_conflicting_columns(filtered_df)
    assert corpus.preserves_conflicting_columns(toxicity.score_toxicity(documents_df))
    expected = [(*row, "mine") for row in corpus.EDGE_CASE_DOCUMENTS]
    assert_rows(filtered_df.select("doc_id", "text", "score"), expected)
