"""Disk usage reports on a file system inventory: ``path``, ``is_dir``, ``length``, ``modified_at``.

A null length counts as 0, and a directory's own length is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.names import path_components
from pagemill.functions.units import MIB

SMALL_FILE_BYTES = MIB


def summarize_usage(inventory: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Count the files, directories and bytes at or below each of ``roots``, in one pass."""
    path, is_dir = F.col("path"), F.col("is_dir")

    def aggregate_root(root: str) -> Column:
        is_under_root = (
            F.lit(True) if root == "/" else (path == root) | path.startswith(f"{root}/")
        )
        is_file = is_under_root & ~is_dir
        return F.struct(
            F.lit(root).alias("root"),
            F.count_if(is_file).alias("n_files"),
            F.count_if(is_under_root & is_dir).alias("n_dirs"),
            F.coalesce(F.sum(F.when(is_file, F.col("length"))), F.lit(0)).alias(
                "n_bytes"
            ),
        )

    return inventory.agg(F.array(*map(aggregate_root, roots)).alias("roots")).select(
        F.inline("roots")
    )


def usage_by_child(inventory: DataFrame, root: str = "/") -> DataFrame:
    """Count the files and bytes under each direct child of ``root``."""
    prefix = [component for component in root.split("/") if component]
    subtree = inventory.withColumn("components", path_components("path"))
    if prefix:
        subtree = subtree.filter(F.slice("components", 1, len(prefix)) == F.lit(prefix))
    return (
        subtree.groupBy(F.get("components", len(prefix)).alias("child"))
        .agg(
            F.expr("count_if(NOT is_dir) AS n_files"),
            F.expr("coalesce(sum(length) FILTER (WHERE NOT is_dir), 0) AS n_bytes"),
        )
        .filter("child IS NOT NULL")
    )


def usage_by_directory(
    inventory: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Roll up file counts and bytes to every directory, including those without an inventory row.

    Files are pre-aggregated by parent, so only directory rows are exploded to their ancestors.
    """
    per_parent = (
        inventory.withColumn("components", path_components("path"))
        .filter("is_dir OR size(components) > 0")
        .selectExpr(
            "*", "slice(components, 1, size(components) - int(NOT is_dir)) AS parent"
        )
        .groupBy("parent")
        .agg(
            F.expr("count_if(NOT is_dir) AS n_files"),
            F.expr("sum(length) FILTER (WHERE NOT is_dir) AS n_bytes"),
            F.expr(f"count_if(NOT is_dir AND length < {small_file_bytes}) AS n_small"),
            F.expr("max(modified_at) FILTER (WHERE NOT is_dir) AS newest_at"),
        )
    )
    return (
        per_parent.selectExpr("*", "explode(sequence(0, size(parent))) AS depth")
        .groupBy(
            F.expr("'/' || array_join(slice(parent, 1, depth), '/') AS directory"),
            "depth",
        )
        .agg(
            F.expr("sum(n_files) AS n_files"),
            F.expr("coalesce(sum(n_bytes), 0) AS n_bytes"),
            F.expr("sum(n_small) AS n_small"),
            F.expr("max(newest_at) AS newest_at"),
        )
    )
