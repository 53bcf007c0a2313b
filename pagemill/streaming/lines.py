"""Assemble single-line pages from a stream of interleaved, late or duplicated dump lines.

An end marker always closes any open page. The lines after one end marker, up to and including the
next, therefore form a span that can be framed independently once all its lines have arrived. As in
batch framing, lines are grouped into blocks, and only spans that cross a block boundary are
shuffled again.

The state carried between micro-batches holds the lines of incomplete spans. A completed span keeps
only its two bounding end markers, with a ``step`` of +1 on the first and -1 on the second. Steps of
adjacent spans cancel, so a fully received archive leaves just two markers and its footer. A line is
a duplicate from a completed span if the running sum of the steps before it is positive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.markers import PAGE_END, PAGE_START
from pagemill.functions.text import strip_controls
from pagemill.operators.framing import BLOCK_LINES, END, START, group_into_blocks
from pagemill.operators.running import (
    bucket_by_number,
    max_preceding,
    add_running_aggregates,
    sum_preceding,
)
from pagemill.scratch import materialize
from pagemill.sources.stored_table import StoredTable
from pagemill.streaming.job import StreamJob


def _build_page_sql(lines_col: str) -> str:
    """Build SQL for the ``first_line`` and text of a complete span's page, or null if absent."""
    start_sql = f"int(array_position({lines_col}.marker, {START}))"
    text_sql = (
        f"array_join(slice({lines_col}, {start_sql}, size({lines_col})).content, ' ')"
    )
    page_sql = f"named_struct('first_line', element_at({lines_col}, {start_sql}).line_no, 'page', {text_sql})"
    return f"if({start_sql} > 0, {page_sql}, NULL)"


def _split_into_fragments(lines_df: DataFrame, block_lines: int) -> DataFrame:
    """Split each block into fragments after every end marker.

    ``after`` is the line number of the preceding end marker, if it is in the same block. A fragment
    that is a complete span keeps only its extracted page in ``found``; others keep their ``lines``.
    """
    split_points_sql = (
        f"transform(lines.marker, (marker, at) -> if(marker = {END}, at + 1, 0))"
    )
    return (
        group_into_blocks(lines_df, strip_controls("line"), block_lines)
        .selectExpr(
            "*",
            f"array_distinct(concat(array(0), {split_points_sql}, array(size(lines)))) AS cuts",
        )
        .selectExpr(
            "archive",
            "block",
            """inline(transform(sequence(0, size(cuts) - 2), i -> named_struct(
                'after', get(lines, cuts[i] - 1).line_no,
                'last', lines[cuts[i + 1] - 1],
                'lines', slice(lines, cuts[i] + 1, cuts[i + 1] - cuts[i]))))""",
        )
        .selectExpr("*", "last.line_no AS last_line", f"last.marker <=> {END} AS ends")
        .selectExpr("*", "ends AND size(lines) <=> last_line - after AS is_whole")
        .selectExpr(
            "archive",
            "block",
            "after",
            "last_line",
            "ends",
            "is_whole",
            "size(lines) AS n_lines",
            f"if(is_whole, {_build_page_sql('lines')}, NULL) AS found",
            "if(is_whole, NULL, lines) AS lines",
        )
    )


def _unfinished(
    fragments_df: DataFrame, steps_df: DataFrame, block_lines: int
) -> DataFrame:
    """Forward-fill ``after`` across blocks and drop fragments of already completed spans."""
    end_markers_df = fragments_df.selectExpr(
        "archive", "block", "if(ends, last_line, NULL) AS end_no"
    )
    steps_df = steps_df.selectExpr("*", f"line_no div {block_lines} AS block")
    block_summaries_df = (
        end_markers_df.unionByName(steps_df, allowMissingColumns=True)
        .groupBy("block", "archive")
        .agg(
            F.expr("max(end_no) AS end_no"),
            F.expr("sum(step) AS step"),
            F.expr(
                "collect_list(struct(line_no, step)) FILTER (WHERE step != 0) AS steps"
            ),
        )
    )
    block_states_df = add_running_aggregates(
        block_summaries_df,
        ["archive"],
        ["block"],
        bucket_by_number("block"),
        end_before=max_preceding("end_no"),
        depth=sum_preceding("step"),
    )
    depth_sql = "aggregate(steps, depth, (total, at) -> total + if(at.line_no < last_line, at.step, 0))"
    return (
        fragments_df.join(
            materialize(block_states_df, "block-states"), ["archive", "block"]
        )
        .filter(f"{depth_sql} = 0")
        .withColumn("after", F.expr("coalesce(after, end_before)"))
        .select(*fragments_df.columns)
    )


def _find_complete_spans(fragments_df: DataFrame, block_lines: int) -> DataFrame:
    """Return the spans that the fragments cover without gaps, with one row per overlapping block.

    Including ``block`` in the join key avoids skew: a long span whose markers have not arrived yet
    would otherwise end up in a single task.
    """
    blocks_sql = f"sequence(after div {block_lines}, end_no div {block_lines})"
    return (
        fragments_df.groupBy("archive", "after")
        .agg(
            F.expr("max(if(ends, last_line, NULL)) AS end_no"),
            F.expr("sum(n_lines) AS n_lines"),
        )
        .filter("n_lines = end_no - after")
        .selectExpr("archive", "after", "end_no", f"explode({blocks_sql}) AS block")
    )


def _build_carryover_state(pending_df: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Return the lines of pending fragments plus the end markers with a nonzero net ``step``."""
    pending_ends_df = pending_df.filter("ends").selectExpr("archive", "last_line", "0")
    end_markers_df = (
        steps_df.union(pending_ends_df)
        .groupBy("archive", "line_no")
        .agg(F.expr("sum(step) AS step"), F.expr("bool_or(step = 0) AS is_waiting"))
        .filter("step != 0 OR is_waiting")
        .selectExpr("archive", "line_no", f"'{PAGE_END}' AS line", "step")
    )
    other_lines_df = (
        pending_df.selectExpr("archive", "inline(lines)")
        .filter(f"marker IS DISTINCT FROM {END}")
        .selectExpr(
            "archive", "line_no", f"if(marker = {START}, '{PAGE_START}', content)", "0"
        )
    )
    return end_markers_df.union(other_lines_df)


class PageAssembler(StreamJob):
    """Append each page in a ``dump_lines`` stream exactly once, when all its lines have arrived."""

    inputs = ("dump_lines",)

    def __init__(
        self, spark: SparkSession, folder: str, block_lines: int = BLOCK_LINES
    ):
        super().__init__(spark, folder)
        pages_schema = (
            "archive string, first_line bigint, last_line bigint, page string"
        )
        state_schema = "archive string, line_no bigint, line string, step bigint"
        self._pages = StoredTable(spark, f"{folder}/pages", pages_schema)
        self.carried = StoredTable(spark, f"{folder}/carried", state_schema)
        self._block_lines = block_lines

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self.carried.for_batch(batch_id).read()
        steps_df = state_df.filter("step != 0").drop("line")
        # An archive starts outside any page, so add a sentinel end marker before its first line.
        sentinels_df = batch_df.filter("line_no = 0").selectExpr(
            "archive", "-1L", f"'{PAGE_END}'"
        )
        lines_df = state_df.drop("step").unionByName(batch_df).union(sentinels_df)
        fragments_df = materialize(
            _split_into_fragments(lines_df, self._block_lines), "pieces"
        )
        fragments_df = _unfinished(fragments_df, steps_df, self._block_lines)

        partial_df = fragments_df.filter("NOT is_whole")
        join_keys = ["archive", "after", "block"]
        complete_spans_df = materialize(
            _find_complete_spans(partial_df, self._block_lines), "completed"
        )
        merged_df = (
            partial_df.join(complete_spans_df, join_keys)
            .groupBy("archive", "after", "end_no")
            .agg(F.expr("sort_array(flatten(collect_list(lines))) AS lines"))
            .selectExpr(
                "archive",
                "after",
                "end_no AS last_line",
                f"{_build_page_sql('lines')} AS found",
            )
        )
        assembled_df = (
            fragments_df.filter("is_whole").select(*merged_df.columns).union(merged_df)
        )
        pages_df = assembled_df.filter("found IS NOT NULL").select(
            "archive", "last_line", "found.*"
        )
        self._pages.for_batch(batch_id).append(pages_df)

        new_steps_df = assembled_df.selectExpr(
            "archive", "stack(2, after, 1, last_line, -1)"
        )
        pending_df = partial_df.join(complete_spans_df, join_keys, "left_anti")
        self.carried.for_batch(batch_id).overwrite(
            _build_carryover_state(pending_df, steps_df.union(new_steps_df))
        )

    def result(self) -> DataFrame:
        return self._pages.read()
