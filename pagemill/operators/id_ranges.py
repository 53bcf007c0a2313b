"""Checks on the page id ranges encoded in archive names.

Range joins are implemented as equi-joins. Each range is decomposed into a few aligned cells with
power-of-two widths (dyadic intervals), and an id falls in exactly one cell of each width. Joining
on cells therefore finds exactly the ranges that contain an id, however wide the ranges are or
however much they overlap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions.names import first_page_id, last_page_id
from pagemill.operators.running import (
    last_preceding,
    max_preceding,
    add_running_aggregates,
)
from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize, materialize_and_measure

_CELL_KEY = ["level", "cell"]


def _extract_id_ranges(manifest: DataFrame) -> tuple[DataFrame, int]:
    """Return archives with a valid ``first_id`` to ``last_id`` range and the maximum cell level."""
    parsed = manifest.select(
        "archive",
        "size_bytes",
        "url",
        first_page_id("archive").alias("first_id"),
        last_page_id("archive").alias("last_id"),
    )
    ranges, metrics = materialize_and_measure(
        parsed.filter("first_id <= last_id"),
        "ranges",
        widest=F.expr("max(last_id - first_id + 1)"),
    )
    return ranges, (metrics["widest"] or 1).bit_length() - 1


def _split_ranges_into_cells(ranges: DataFrame, max_level: int) -> DataFrame:
    """Split each range into the cells that fit inside it but whose parent cell does not."""
    return (
        ranges.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
        .selectExpr(
            "*",
            "shiftright(first_id - 1, level) + 1 AS lowest",
            "shiftright(last_id + 1, level) - 1 AS highest",
        )
        .filter("lowest <= highest")
        .selectExpr(
            *ranges.columns,
            "level",
            "explode(array(if(lowest % 2 = 1, lowest, NULL), if(highest % 2 = 0, highest, NULL)))"
            " AS cell",
        )
        .filter("cell IS NOT NULL")
    )


def _explode_enclosing_cells(
    points: DataFrame, id_column: str, max_level: int
) -> DataFrame:
    levels = points.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
    return levels.selectExpr("*", f"shiftright({id_column}, level) AS cell")


def find_overlaps(manifest: DataFrame) -> DataFrame:
    """Find archive pairs whose page id ranges overlap, i.e. one starts inside the other."""
    ranges, max_level = _extract_id_ranges(manifest)
    other_ranges = ranges.selectExpr(
        "archive AS other", "first_id AS other_first", "last_id AS other_last"
    )
    start_cells = _explode_enclosing_cells(other_ranges, "other_first", max_level)
    return (
        skew_join(
            start_cells,
            _split_ranges_into_cells(ranges.drop("size_bytes", "url"), max_level),
            _CELL_KEY,
        )
        .filter("first_id < other_first OR archive < other")
        .selectExpr(
            "least(archive, other) AS archive_a",
            "greatest(archive, other) AS archive_b",
            "other_first AS first_id",
            "least(last_id, other_last) AS last_id",
            """CASE WHEN first_id = other_first AND last_id = other_last THEN 'equal'
                    WHEN first_id = other_first OR last_id >= other_last THEN 'nested'
                    ELSE 'partial' END AS relation""",
        )
    )


def find_gaps(manifest: DataFrame) -> DataFrame:
    """Find the id ranges between the minimum and maximum id that no archive covers."""
    widest_ranges = (
        _extract_id_ranges(manifest)[0]
        .groupBy("first_id")
        .agg(F.max("last_id").alias("last_id"))
    )
    return (
        add_running_aggregates(
            widest_ranges, [], ["first_id"], covered_to=max_preceding("last_id")
        )
        .filter("first_id > covered_to + 1")
        .selectExpr(
            "covered_to + 1 AS first_id",
            "first_id - 1 AS last_id",
            "first_id - covered_to - 1 AS n_ids",
        )
    )


def locate_page_ids(page_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """For each ``page_id``, count the archives that cover it and return the smallest download.

    The result changes only at range boundaries. It is computed for those ids and forward-filled to
    each page from the nearest boundary at or below its id, so pages are never joined with ranges.
    """
    ranges, max_level = _extract_id_ranges(manifest)
    sort_key = "struct(size_bytes IS NULL AS is_unknown, size_bytes, archive, url)"
    cells = (
        _split_ranges_into_cells(ranges, max_level)
        .groupBy(*_CELL_KEY)
        .agg(F.expr("count(*) AS n_ranges"), F.expr(f"min({sort_key}) AS best"))
    )
    boundaries = ranges.selectExpr(
        "explode(array(first_id, last_id + 1)) AS page_id"
    ).distinct()
    boundary_matches = (
        skew_join(
            _explode_enclosing_cells(boundaries, "page_id", max_level),
            cells,
            _CELL_KEY,
            "left",
        )
        .groupBy("page_id")
        .agg(F.expr("struct(sum(n_ranges) AS n_ranges, min(best) AS best) AS answer"))
    )
    points = boundary_matches.withColumn("is_page", F.lit(False)).unionByName(
        page_ids.selectExpr("page_id", "true AS is_page"), allowMissingColumns=True
    )
    points = materialize(points, "points")
    return (
        add_running_aggregates(
            points, [], ["page_id", "is_page"], found=last_preceding("answer")
        )
        .filter("is_page")
        .selectExpr(
            "page_id",
            "coalesce(found.n_ranges, 0) AS n_candidates",
            "found.best.archive",
            "found.best.url",
        )
    )
