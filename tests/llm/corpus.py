"""Small test corpora. All texts are synthetic."""

import random
import re

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "draw",
    "version",
    "spans",
    "member",
    "count",
    "_0",
    "_input_0",
    "a.b",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = "ba be ko mi ru za né tö ve xi".split()
    lengths = (rng.randint(1, 5) for _ in range(n_words))
    words = ("".join(rng.choices(syllables, k=length)) for length in lengths)
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "ONE  two"),
    (6, "naïve café 日本語 🙂 ▁mark\x00 it's <|endoftext|>\n\n  end × 3,5 "),
    (7, generate_text(7, 60)),
    (7, generate_text(7, 60)),
    (8, generate_text(8, 40)),
    (8, generate_text(7, 60) + "\n" + generate_text(9, 5)),
    (None, generate_text(7, 60)),
    (None, None),
    (-5, generate_text(10, 13)),
    (2**62, "\n" + generate_text(10, 13).replace(" ", "\t ")),
    (11, generate_text(11, 30_000)),
    (12, "la " * 5_000),
    (13, "x" * 3_000),
    (14, "la " * 20),
]


def make_documents_df(spark, rows):
    return frame(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(result_df):
    table = result_df.toArrow()
    return len(table) > 0 and all(
        set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS
    )
