"""Helpers for reading test tables and comparing results."""

import hashlib
import math
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill.sources.tables import SCHEMAS


@cache
def table_rows(data_dir, name):
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_table(rows, name, path):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, SCHEMAS[name]), path)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def select_fields(items, field_names):
    return [
        tuple(getattr(item, name) for name in field_names.split()) for item in items
    ]


def md5_hex(content):
    if content is None:
        return None
    return hashlib.md5(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def read_folder_contents(folder):
    return {
        path.name: path.read_bytes()
        for path in Path(folder).iterdir()
        if path.is_file()
    }


def records(df):
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def _as_utc(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def _sort_rows(rows):
    rows = [tuple(map(_as_utc, row)) for row in rows]
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def assert_rows(df, expected, tolerance=1e-12):
    """Assert that ``df`` has the expected rows, in any order. Floats use relative ``tolerance``."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance)
        return left == right

    actual = _sort_rows(vars(row).values() for row in records(df))
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def assert_percentiles(df, values_by_group, percentiles):
    """Check (group key, percentile, count, estimate) rows, allowing a rank error of 0.5%."""
    rows = sorted(tuple(vars(row).values()) for row in records(df))
    assert [row[:-2] for row in rows] == sorted(
        (*key, p) for key in values_by_group for p in percentiles
    )
    for *key, percentile, count, estimate in rows:
        values = values_by_group[tuple(key)]
        assert count == len(values) and estimate in values
        assert (
            100 * sum(value <= estimate for value in values)
            >= (percentile - 0.5) * count
        )
        assert (
            100 * sum(value < estimate for value in values)
            <= (percentile + 0.5) * count
        )
    for estimates in group_by(rows, lambda row: row[:-3]).values():
        assert [row[-1] for row in estimates] == sorted(row[-1] for row in estimates)
