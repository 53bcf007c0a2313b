"""Per-row aggregation that counts array elements without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import prevent_inlining


def count_elements(
    df: DataFrame, array_col: str, element_col: str, count_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per distinct element, as ``element_col`` and ``count_col``."""
    run_ends = "array_compact(transform(_sorted, (e, i) -> if(get(_sorted, i + 1) = e, NULL, i)))"
    runs = f"""transform(_ends, (at, i) -> named_struct(
        '{element_col}', _sorted[at], '{count_col}', at - coalesce(get(_ends, i - 1), -1L)))"""
    return (
        df.withColumn("_sorted", prevent_inlining(F.sort_array(array_col)))
        .withColumn("_ends", prevent_inlining(F.expr(run_ends)))
        .selectExpr(
            *(name for name in df.columns if name != array_col), f"inline({runs})"
        )
    )
