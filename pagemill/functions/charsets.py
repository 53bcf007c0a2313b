"""Decode HTTP response bodies using the charset declared in the Content-Type header."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemill.functions.text import ascii_upper

DEFAULT_CHARSET = "UTF-8"
SUPPORTED_CHARSETS = (
    "UTF-8",
    "US-ASCII",
    "ISO-8859-1",
    "WINDOWS-1252",
    "UTF-16BE",
    "UTF-16LE",
    "GBK",
)


def extract_charset(content_type: Column | str) -> Column:
    """The upper-cased charset parameter of a Content-Type header, or UTF-8 without one."""
    raw_charset = F.regexp_extract(content_type, "(?i)charset=([^;]*)", 1)
    charset = ascii_upper(F.btrim(raw_charset, F.lit(" '\"")))
    return F.coalesce(F.nullif(charset, F.lit("")), F.lit(DEFAULT_CHARSET))


def _decode_strict(body: bytes | None, charset: str) -> str | None:
    if body is None or charset not in SUPPORTED_CHARSETS:
        return None
    try:
        return body.decode(charset)
    except UnicodeDecodeError:
        return None


def _decode_batch(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
    texts = map(_decode_strict, bodies.to_pylist(), charsets.to_pylist())
    return pa.array(texts, pa.string())


def try_decode(body: Column, charset: Column) -> Column:
    """Decode bytes, returning null for an unsupported charset or an invalid byte sequence.

    UTF-8 is decoded in the JVM. Only non-UTF-8 bodies are sent to a Python UDF, because Spark's
    ``decode`` lacks some of those charsets and raises on invalid bytes.
    """
    is_utf8 = charset == DEFAULT_CHARSET
    non_utf8_text = F.arrow_udf(_decode_batch, "string")(
        F.when(~is_utf8, body), charset
    )
    return F.when(is_utf8, F.try_validate_utf8(body.cast("string"))).otherwise(
        non_utf8_text
    )
