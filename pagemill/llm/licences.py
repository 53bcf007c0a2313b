"""Recognise licences by their sentences, with built-in SQL functions only.

After German, Manabe and Inoue (2010). A text is cut into sentences, each sentence is normalised
and looked up among the known ones, and the sequence of identifiers is matched against rules that
list sentences in order. It is one projection: nothing is shuffled and no Python runs in the tasks.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm.licence_rules import (
    CATEGORIES,
    CUE_WORDS,
    HOLDER_NAME_REPLACEMENTS,
    LICENCES,
    RIGHTS_RESERVED,
    STATEMENT_PREFIX_PATTERN,
    Licence,
)

# So many unknown sentences, such as list numbers, may stand between two sentences of a rule.
MAX_SENTENCE_GAP = 2

# A sentence ends at a stop before white space, at a colon that ends a line, or at a line that
# holds nothing but comment marks. The "v." before a version is no stop.
_SENTENCE_END_PATTERN = (
    r"[.;!?](?<!\bv\.)[\"')]*(?=\s|$)|:[ \t\r]*(?=\n)|\n[ \t\r#*/;%>-]*\n"
)
# Applied in order to a sentence in lower case.
_NORMALISATION_RULES = {
    r"[^a-z0-9]+": " ",
    r"^ | $": "",
    "licence": "license",
    f"^(?:{STATEMENT_PREFIX_PATTERN})": "licensed under ",
} | HOLDER_NAME_REPLACEMENTS


class LicenceRule(NamedTuple):
    """The identifiers of the sentences that declare a licence, in order."""

    licence: str
    category: str
    sentence_ids: list[int]


def _expand_variants(sentence: str) -> Iterator[str]:
    """The normalised sentence with each choice among its ``{one|other}``."""
    parts = [part.split("|") for part in re.split(r"[{}]", sentence)]
    for wording in map("".join, product(*parts)):
        wording = wording.lower()
        for pattern, replacement in _NORMALISATION_RULES.items():
            wording = re.sub(pattern, replacement, wording)
        yield wording


def compile_rules(
    licences: Sequence[Licence], cue_words: Sequence[str] = CUE_WORDS
) -> tuple[dict[str, int], list[LicenceRule]]:
    """Number the sentences of ``licences``. Returns each wording's number, and the rules."""
    numbers: dict[str, int] = {}
    known: dict[str, int] = {}

    def identify(sentence: str) -> int:
        number = numbers.setdefault(sentence, len(numbers))
        for wording in _expand_variants(sentence):
            if not any(cue in wording for cue in cue_words):
                raise ValueError(f"No cue word would lead to this sentence: {wording}")
            if known.setdefault(wording, number) != number:
                raise ValueError(
                    f"Two different sentences allow this wording: {wording}"
                )
        return number

    rules = []
    for licence in licences:
        statements = [(f"Licensed under {name}",) for name in licence.names]
        for notice in (*statements, *licence.notices):
            rules.append(
                LicenceRule(
                    licence.identifier, licence.category, list(map(identify, notice))
                )
            )
    return known, rules


def _nested_literal(value: object, schema: str) -> Column:
    """A nested literal. The optimizer folds it, so it is parsed only once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _has_cue_word(lowered: Column, cue_words: Sequence[str]) -> Column:
    return reduce(or_, map(lowered.contains, cue_words))


def _find_known_sentences(
    lowered: Column, known: dict[str, int], cue_words: Sequence[str]
) -> Column:
    """The ``place`` and ``id`` of each known sentence of a text.

    A notice is often wrapped over lines, but often enough a line of its own without a stop. So
    where a sentence is not known as a whole, its lines are looked up one by one.
    """
    identifiers = _nested_literal(known, "map<string, int>")

    def identify(sentence: Column) -> Column:
        normalised = sentence
        for pattern, replacement in _NORMALISATION_RULES.items():
            normalised = F.regexp_replace(normalised, pattern, replacement)
        return F.when(
            _has_cue_word(sentence, cue_words),
            F.try_element_at(identifiers, normalised),
        )

    def entries(sentence: Column, place: Column) -> Column:
        by_line = F.array_compact(F.transform(F.split(sentence, "\n"), identify))
        whole = identify(sentence)
        ids = F.when(whole.isNull(), by_line).otherwise(F.array(whole))
        found = F.transform(
            ids, lambda id: F.struct(place.alias("place"), id.alias("id"))
        )
        return F.when(_has_cue_word(sentence, cue_words), found)

    sentences = F.when(
        _has_cue_word(lowered, cue_words), F.split(lowered, _SENTENCE_END_PATTERN)
    )
    return F.flatten(
        F.array_compact(F.transform(F.coalesce(sentences, F.array()), entries))
    )


# The rules whose sentences come next among the known ones, from any of those, without a long gap.
_RULE_MATCHES_SQL = f"""flatten(transform(sentences, (first, at) -> transform(
    filter(rules, rule -> rule.sentence_ids[0] = first.id
        AND slice(sentences, at + 1, size(rule.sentence_ids)).id = rule.sentence_ids
        AND forall(
            slice(sequence(at, at + size(rule.sentence_ids)), 2, size(rule.sentence_ids) - 1),
            next -> sentences[next].place - sentences[next - 1].place <= {MAX_SENTENCE_GAP + 1})),
    rule -> struct(
        rule.licence AS licence,
        rule.category AS category,
        first.place AS first_sentence,
        sentences[at + size(rule.sentence_ids) - 1].place AS last_sentence))))"""


def scan_licences(
    documents: DataFrame,
    licences: Sequence[Licence] = LICENCES,
    cue_words: Sequence[str] = CUE_WORDS,
) -> DataFrame:
    """Add or replace ``licences``, ``category`` and ``matches``, from the whole ``text``.

    ``licences`` is sorted and distinct, ``category`` the most restrictive of theirs, and
    ``matches`` tells which sentences, counted from 0, declare each. A text that is null, empty or
    declares nothing has empty lists and a null category. All rows and other columns are kept. Only
    sentences with one of ``cue_words`` are normalised, so every known sentence must hold one.
    """
    known, rules = compile_rules(licences, cue_words)
    rule_type = (
        "array<struct<licence: string, category: string, sentence_ids: array<int>>>"
    )
    by_precedence = ", ".join(
        f"'{category}'" for category in (*reversed(CATEGORIES), RIGHTS_RESERVED)
    )
    return (
        documents.drop("licences", "category", "matches")
        .selectExpr("struct(*) AS row", "lower(text) AS lowered")
        .select(
            "row",
            _find_known_sentences(F.col("lowered"), known, cue_words).alias(
                "sentences"
            ),
            _nested_literal([rule._asdict() for rule in rules], rule_type).alias(
                "rules"
            ),
        )
        .selectExpr("row", f"{_RULE_MATCHES_SQL} AS matches")
        .selectExpr(
            "row.*",
            "array_sort(array_distinct(matches.licence)) AS licences",
            f"get(array_intersect(array({by_precedence}), matches.category), 0) AS category",
            "matches",
        )
    )
