"""Score documents for toxicity using fuzzy lexicon matches and their context.

The lexicon is a list of common insults, extended with abusive words learned from labelled
documents. ``TermAutomaton`` matches its terms even when they are misspelled. Each match is weighted
by its context, to distinguish quoted or reported insults from targeted ones. A logistic regression
model converts the weighted matches into a score; without labels it uses its default weights.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.batches import (
    Words,
    split_batches,
    broadcast_model,
    flatten_to_bytes,
    map_batches,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    as_binary_array,
    with_arrow_columns,
    find_word_bounds,
)
from pagemill.llm.lexicon import (
    ABUSIVE_TERMS,
    SEPARATOR_CHARS,
    TermAutomaton,
    fold,
    may_stand_in_word,
)
from pagemill.scratch import frees_scratch, materialize_and_measure

TOXICITY_THRESHOLD = 0.5
# Maximum number of labelled documents used for training, sampled by a hash of their ids.
MAX_EXAMPLES = 200_000
# Model size limits: learned terms, and allowlisted words (harmless words that resemble a term).
MAX_LEARNED_TERMS = 50_000
MAX_ALLOWLIST_WORDS = 500_000
# Priors: the expected number of abusive words, and the fraction of documents containing one
# that are toxic.
EXPECTED_TERMS = 100
TERM_PRECISION = 0.95

CONTEXT_WORDS = 4
QUOTATION_BYTES = 120
QUOTED_WEIGHT = 0.3
REPORTED_WEIGHT = 0.4
AIMED_WEIGHT = 1.5

# Match kinds, in order: a listed term, a clear misspelling of one, an ambiguous misspelling of one,
# a learned term, and a misspelling of a learned term.
LISTED, DISGUISED, DOUBTFUL, LEARNED, NEAR_LEARNED = KINDS = range(5)
# Misspellings are rare in labelled data, so those of a listed term share the term's weights:
# clear misspellings get the full weight, and ambiguous ones are scaled by this factor.
AMBIGUOUS_MATCH_WEIGHT = 0.5
_FEATURE_GROUP_BY_KIND = {
    LISTED: 0,
    DISGUISED: 0,
    DOUBTFUL: 0,
    LEARNED: 1,
    NEAR_LEARNED: 2,
}
# Each group has three features: the strongest match, the other matched terms, and match density.
DEFAULT_WEIGHTS = (
    *(6.0, 1.0, 0.5),
    *(3.0, 3.0, 1.0),
    *(0.5, 1.0, 0.5),
)
DEFAULT_BIAS = -4.0
# Regularisation strength, which shrinks the fitted weights towards the defaults.
PRIOR_PRECISION = 0.5

_REPORTING_WORDS = frozenset(
    "called calling insult insults labelled quote quoted said says slur slurs term terms word "
    "words wrote".split()
)
_SECOND_PERSON_WORDS = frozenset("u ur you your yours yourself yourselves".split())
_WORD_PATTERN = re.compile(r"\w+")
_OPEN_QUOTE_PATTERN = re.compile(
    r"""(?:[“„«‘]|(?<![^\s(\[:])["'](?!\s))[^"“”„«»\n]*\Z"""
)
_CLOSE_QUOTE_PATTERN = re.compile(r"""[^"„«\n]*?(?:[”“»]|(?<!\s)["'’](?!\w))""")
_QUOTED_LINE_PATTERN = re.compile(r"(?:\A|\n)> [^\n]*\Z")
_IS_WORD_BYTE = np.array(
    [n > 127 or chr(n).isalnum() or chr(n) in "@$*" for n in range(256)]
)
_SEPARATOR_BYTES = list(SEPARATOR_CHARS.encode())
# Ambiguous word boundaries: "!" or a zero-width space can occur inside a word or between words. So
# can a space between single letters, if it follows "a" or borders letters with another separator.
_CANDIDATE_BREAK_PATTERN = re.compile("[!\u200b]|(?<=^a) | (?=.[._-])|(?<=[._-].) ")


def _find_non_ascii_delimiters(data: np.ndarray) -> np.ndarray:
    """Return the positions of all bytes in non-ASCII punctuation, symbols and spaces."""
    starts = np.flatnonzero(data >= 0xC0)
    widths = np.digitize(data[starts], [0xC0, 0xE0, 0xF0]) + 1
    positions = concat_ranges(starts, widths)
    chars = (
        as_binary_array(data[positions], lengths_to_offsets(widths))
        .view(pa.large_string())
        .dictionary_encode()
    )
    is_word_char = np.fromiter(
        map(may_stand_in_word, chars.dictionary.to_pylist()), bool
    )
    return positions[~is_word_char[chars.indices.to_numpy()].repeat(widths)]


def _find_token_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in UTF-8 texts."""
    in_word = _IS_WORD_BYTE[data]
    in_word[_find_non_ascii_delimiters(data)] = False
    in_word[1:-1] |= (data[1:-1] == ord("!")) & in_word[:-2] & in_word[2:]
    starts, ends = find_word_bounds(in_word, offsets)

    # Merge single letters with a separator between them into one word, within the same text only.
    merge_idx = np.flatnonzero(ends[1:] - starts[:-1] == 3)
    merge_idx = merge_idx[np.isin(data[starts[merge_idx] + 1], _SEPARATOR_BYTES)]
    text_ends = offsets[np.searchsorted(offsets, starts[merge_idx], "right")]
    merge_idx = merge_idx[starts[merge_idx + 1] < text_ends]
    return np.delete(starts, merge_idx + 1), np.delete(ends, merge_idx)


class _TokenizedBatch:
    """The words in a batch of texts, dictionary-encoded as indices into ``spellings``."""

    def __init__(self, texts: pa.Array):
        data, self._offsets = flatten_to_bytes(pc.ascii_lower(texts))
        self._data = data
        self._starts, self._ends = _find_token_bounds(data, self._offsets)
        words = Words.between(data, self._offsets, self._starts, self._ends)
        encoded = (
            as_binary_array(words.data, words.offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        self.spellings: list[str] = (
            pc.ascii_trim(encoded.dictionary, " !").to_numpy(False).tolist()
        )
        self.numbers = encoded.indices.to_numpy()
        self.counts = words.counts
        self.rows = segment_ids(self.counts)

    def around(self, word_idx: int) -> tuple[str, str]:
        """Return the context immediately before and after a word."""
        text_start, text_end = self._offsets[
            self.rows[word_idx] : self.rows[word_idx] + 2
        ]
        start = self._starts[word_idx]
        end = self._ends[word_idx]
        before = self._data[max(text_start, start - QUOTATION_BYTES) : start]
        after = self._data[end : min(text_end, end + QUOTATION_BYTES)]
        return before.tobytes().decode(errors="ignore"), after.tobytes().decode(
            errors="ignore"
        )


def context_weight(before: str, after: str) -> float:
    """Return the weight of a match given its lowercase context. Neutral context has weight 1."""
    preceding_words = set(_WORD_PATTERN.findall(before)[-CONTEXT_WORDS:])
    nearby_words = preceding_words.union(_WORD_PATTERN.findall(after)[:CONTEXT_WORDS])
    reported_weight = REPORTED_WEIGHT if preceding_words & _REPORTING_WORDS else 1.0
    in_quotes = _OPEN_QUOTE_PATTERN.search(before) and _CLOSE_QUOTE_PATTERN.match(after)
    if in_quotes or _QUOTED_LINE_PATTERN.search(before):
        return QUOTED_WEIGHT * reported_weight
    return AIMED_WEIGHT if nearby_words & _SECOND_PERSON_WORDS else reported_weight


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the feature weights for its matches. The defaults work without training."""

    listed: frozenset[str] = frozenset(ABUSIVE_TERMS)
    learned: frozenset[str] = frozenset()
    harmless: frozenset[str] = frozenset()
    weights: tuple[float, ...] = (*DEFAULT_WEIGHTS, DEFAULT_BIAS)

    @cached_property
    def _automaton(self) -> TermAutomaton:
        return TermAutomaton(sorted(self.listed | self.learned))

    def recognize(
        self, spelling: str, allow_split: bool = True
    ) -> tuple[int, str] | None:
        """Return the match kind and term for a word or, failing that, a part of it; else None."""
        word = fold(spelling)
        match = self._automaton.match(word)
        if (
            not match
            and allow_split
            and not spelling.isalpha()
            and _CANDIDATE_BREAK_PATTERN.search(spelling)
        ):
            part_matches = (
                self.recognize(part, False)
                for part in _CANDIDATE_BREAK_PATTERN.split(spelling)
            )
            return min(filter(None, part_matches), default=None)
        if not match or word in self.harmless:
            return None
        if match.term not in self.listed:
            return NEAR_LEARNED if match.edits else LEARNED, match.term
        if not match.edits or word == f"{match.term}s":
            return LISTED, match.term
        # Different letters may form another word, unless the term is long for its edit distance.
        is_unambiguous = (
            set(word) == set(match.term) or len(match.term) > 6 * match.edits
        )
        return (
            DISGUISED if is_unambiguous or not spelling.isalpha() else DOUBTFUL
        ), match.term

    def features(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Return the feature matrix, with the intercept last, and each text's matched terms."""
        tokens = _TokenizedBatch(texts)
        spelling_matches = list(map(self.recognize, tokens.spellings))
        is_match = np.fromiter(map(bool, spelling_matches), bool)
        matches = defaultdict(lambda: defaultdict(list))
        weighted_counts = defaultdict(float)
        for word_idx in np.flatnonzero(is_match[tokens.numbers]):
            kind, term = spelling_matches[tokens.numbers[word_idx]]
            key = tokens.rows[word_idx], _FEATURE_GROUP_BY_KIND[kind]
            weight = context_weight(*tokens.around(word_idx))
            if kind == DOUBTFUL:
                # This may be an ordinary word, so its frequency is excluded from the match density.
                weight *= AMBIGUOUS_MATCH_WEIGHT
            else:
                weighted_counts[key] += weight
            matches[key][term].append(weight)

        features = np.zeros((len(texts), len(self.weights)))
        terms = [set() for _ in texts]
        features[:, -1] = 1
        for (row, group), weights_by_term in matches.items():
            *other_weights, max_weight = sorted(map(max, weights_by_term.values()))
            matches_per_100_words = (
                100 * weighted_counts[row, group] / max(tokens.counts[row], 100)
            )
            log_features = np.log1p([sum(other_weights), matches_per_100_words])
            features[row, 3 * group : 3 * group + 3] = max_weight, *log_features
            terms[row].update(weights_by_term)
        return features, list(map(sorted, terms))


def _predict_proba(features: np.ndarray, weights: Iterable[float]) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features * np.array(weights)).sum(axis=1) / 2)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's clean document count per batch, plus a row per toxic document using it.

    Toxic rows hold the words around the first occurrence, so that copied text can be deduplicated.
    """
    for batch in split_batches(batches):
        tokens = _TokenizedBatch(batch["text"])
        normalized = pa.array(
            list(map(fold, tokens.spellings)), pa.string()
        ).dictionary_encode()
        words, word_ids = (
            normalized.dictionary,
            normalized.indices.to_numpy()[tokens.numbers],
        )
        _, first_idx = np.unique(tokens.rows * len(words) + word_ids, return_index=True)
        is_toxic = batch["toxic"].to_numpy(False)[tokens.rows[first_idx]]
        n_clean = np.bincount(word_ids[first_idx[~is_toxic]], minlength=len(words))
        col_names, first_idx = ["word", "n_clean", "setting"], first_idx[is_toxic]
        yield pa.record_batch(
            [words, n_clean, pa.nulls(len(words), pa.string())], col_names
        )
        neighbours = (
            np.clip(first_idx + offset, 0, len(word_ids) - 1) for offset in (-1, 1)
        )
        neighbours = (
            np.where(tokens.rows[idx] == tokens.rows[first_idx], idx, first_idx)
            for idx in neighbours
        )
        context = pc.binary_join_element_wise(
            *(words.take(word_ids[idx]) for idx in neighbours), " "
        )
        yield pa.record_batch(
            [words.take(word_ids[first_idx]), np.zeros_like(first_idx), context],
            col_names,
        )


def _collect_top_words(words: DataFrame, sort_col: str, limit: int) -> frozenset[str]:
    top_df = words.orderBy(F.desc(sort_col), "word").limit(limit)
    return frozenset(top_df.select("word").toArrow()[0].to_pylist())


def _match_words(model: Broadcast, words: pa.Array) -> list[list[bool]]:
    return [[bool(model.value.recognize(word)) for word in words.to_pylist()]]


def _with_learned_words(
    model: ToxicityModel, examples: DataFrame, base_rate: float
) -> ToxicityModel:
    """Add likely abusive words to the lexicon, and allowlist harmless words that resemble a term.

    ``base_rate`` is the probability that a document containing an ordinary word is toxic.
    """
    counts_df, vocab_metrics = materialize_and_measure(
        map_batches(
            examples, _count_words, "word string, n_clean bigint, setting string"
        )
        .filter("word != ''")
        .groupBy("word")
        .agg(
            F.expr("sum(n_clean) AS n_clean"),
            F.expr("count(DISTINCT setting) AS n_toxic"),
        ),
        "word-counts",
        size=F.count("*"),
    )
    log_odds = (
        F.col("n_toxic") * log(TERM_PRECISION / base_rate)
        + F.col("n_clean") * log((1 - TERM_PRECISION) / (1 - base_rate))
        - log(1 + vocab_metrics["size"] / EXPECTED_TERMS)
    )
    abusive_df = counts_df.withColumn("evidence", log_odds).filter(
        "evidence > 1 AND n_toxic > 2"
    )
    model = replace(
        model,
        learned=_collect_top_words(abusive_df, "evidence", MAX_LEARNED_TERMS)
        - model.listed,
    )

    match_words = partial(_match_words, broadcast_model(examples.sparkSession, model))
    benign_df = counts_df.filter("n_clean > 1 AND n_clean > 2 * n_toxic")
    benign_df = benign_df.filter(~F.col("word").isin(*model.listed))
    benign_df = with_arrow_columns(
        benign_df, [F.col("word")], match_words, "is_match boolean"
    )
    return replace(
        model,
        harmless=_collect_top_words(
            benign_df.filter("is_match"), "n_clean", MAX_ALLOWLIST_WORDS
        ),
    )


def _extract_features(model: Broadcast, texts: pa.Array) -> list:
    return [list(model.value.features(texts)[0])]


def _fit_logistic_regression(
    table: pa.Table, prior: np.ndarray, precision: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method, using a Gaussian prior with the given mean and precision matrix."""
    x = pc.list_flatten(table["x"]).to_numpy().reshape(len(table), -1)
    y = table["toxic"].to_numpy()
    counts = table["count"].to_numpy()
    weights = prior

    def loss(weights: np.ndarray) -> float:
        log_loss = counts @ np.logaddexp(0, np.where(y, -1, 1) * (x @ weights))
        return log_loss + (weights - prior) @ precision @ (weights - prior) / 2

    while True:
        probs = _predict_proba(x, weights)
        gradient = (counts * (probs - y)) @ x + precision @ (weights - prior)
        hessian = (x.T * counts * probs * (1 - probs)) @ x
        step = np.linalg.solve(hessian + precision, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return weights


def _with_fitted_weights(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the weights to the examples, regularising towards the model's current weights.

    A large clean class lowers the bias until it outweighs matches that are rare in the examples,
    such as a single insult in a long text. The other weights are therefore regularised towards
    their original ratio to the bias, which preserves predictions for cases the examples lack.
    """
    extract_features = partial(
        _extract_features, broadcast_model(examples.sparkSession, model)
    )
    features_df = with_arrow_columns(
        examples, [F.col("text")], extract_features, "x array<double>", ["text"]
    )
    table = features_df.groupBy("x", "toxic").count().toArrow()
    prior = np.array(model.weights)
    penalty_matrix = np.eye(len(model.weights))
    penalty_matrix[:-1, -1] = -prior[:-1] / prior[-1]
    weights = _fit_logistic_regression(
        table, prior, PRIOR_PRECISION * penalty_matrix.T @ penalty_matrix
    )
    if weights[-1] >= 0:
        # Scaling with a non-negative bias would make insults lower the score, so use plain L2.
        weights = _fit_logistic_regression(
            table, prior, PRIOR_PRECISION * np.eye(len(prior))
        )
    # Round away floating-point differences caused by summation order.
    return replace(model, weights=tuple(weights.round(3).tolist()))


@frees_scratch
def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    terms: Iterable[str] = ABUSIVE_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Extend the lexicon ``terms`` and fit weights on ``labels`` (``doc_id``, 0/1 ``toxic``).

    Uses at most ``max_examples`` labels, which bounds the broadcast size and the training cost.
    Null labels and ids are skipped, and an id with conflicting labels is treated as toxic. Returns
    the default model unless there are both clean and toxic examples.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = documents.selectExpr("doc_id", "text").filter("text IS NOT NULL")
    examples, metrics = materialize_and_measure(
        texts.join(F.broadcast(sampled_labels), "doc_id").selectExpr(
            "make_valid_utf8(text) text", "toxic"
        ),
        "examples",
        share=F.expr(
            "try_divide(sum(int(toxic) * octet_length(text)), sum(octet_length(text)))"
        ),
    )
    model = ToxicityModel(frozenset(map(fold, terms)))
    if not 0 < (metrics["share"] or 0) < TERM_PRECISION:
        return model
    return _with_fitted_weights(
        _with_learned_words(model, examples, metrics["share"]), examples
    )


def _scores(model: Broadcast, texts: pa.Array) -> list:
    features, terms = model.value.features(texts)
    return [_predict_proba(features, model.value.weights), terms]


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), keep_text: bool = True
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``terms`` (the matched lexicon terms).

    The score depends only on the full ``text``, and no shuffle is required. Every row is scored,
    including duplicates. A null or empty text gets the same low score as any text without a match.
    """
    score_batch = partial(_scores, broadcast_model(documents.sparkSession, model))
    schema = "score double, terms array<string>"
    drop_cols = [] if keep_text else ["text"]
    return with_arrow_columns(
        documents, [F.make_valid_utf8("text")], score_batch, schema, drop_cols
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return the rows that score below ``TOXICITY_THRESHOLD``, with all columns unchanged."""
    nested_df = documents.selectExpr("text", "struct(*) AS row")
    scored_df = score_toxicity(nested_df, model, keep_text=False)
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")
