"""Find page boundaries in a table of dump lines: ``archive``, ``line_no`` and ``line``.

A start marker outside a page opens one, and the next end marker closes it. Archives are split into
blocks by line number, and each block is collected into one row and split into page fragments
independently. Only its lead (the lines before its first start marker or through its first end
marker) depends on earlier blocks. A scan over one summary row per block then determines which leads
are inside a page and each block's first page number. The lines are therefore shuffled only once,
and a large archive is spread across all tasks.

Rows may arrive in any order. Duplicate rows count once, and gaps in line numbers are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.markers import END_TAG, PAGE_END, PAGE_START, START_TAG
from pagemill.functions.text import strip_controls
from pagemill.operators.running import (
    WindowAggregate,
    bucket_by_number,
    last_preceding,
    add_running_aggregates,
    sum_preceding,
    sum_over_partition,
)
from pagemill.scratch import MIN_FILE_BYTES, materialize, materialize_bucketed
from pagemill.session import estimate_size_bytes, get_shuffle_partitions

BLOCK_LINES = 1 << 12
# Values of the ``marker`` field of a line within a block.
START, END = 1, 2

# Put a hash first: Spark sorts on a prefix of the first key, and archive names share a prefix.
_BLOCK_HASH_SQL = "xxhash64(archive, block) AS block_hash"
_BLOCK_KEY = ["block_hash", "archive", "block"]
_JOINED_BYTES_SQL = "aggregate({}, -1L, (total, n_bytes) -> total + n_bytes + 1)"


def group_into_blocks(lines: DataFrame, content: Column, block_lines: int) -> DataFrame:
    """Return one row per ``archive`` and ``block``, with its deduplicated ``lines`` in order.

    Each line is a struct of ``line_no``, a nullable ``marker`` and ``content``. Nothing else is
    shuffled, so jobs that do not need the text avoid shuffling it. ``n_rows`` includes duplicates.
    """
    marker = f"CASE line WHEN '{PAGE_START}' THEN {START} WHEN '{PAGE_END}' THEN {END} END marker"
    line = F.struct("line_no", F.expr(marker), content.alias("content")).alias("line")
    return (
        lines.select("archive", F.expr(f"line_no div {block_lines} AS block"), line)
        .selectExpr("*", _BLOCK_HASH_SQL)
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.expr("sort_array(collect_set(line)) AS lines"),
            F.expr("count(*) AS n_rows"),
        )
        .select("archive", "block", "n_rows", "lines")
    )


def _with_page_spans(blocks: DataFrame) -> DataFrame:
    """Add the ``[start, stop)`` ``spans`` of each block's lead and pages, plus summary columns.

    ``turns`` holds the state transitions: the markers that open or close a page, assuming the block
    begins inside one. They alternate, starting with an end marker. The lines through that marker
    form the lead and, from the first start marker on, the head. Both have ``piece`` 0; later pages
    are numbered from 1. With S and E for the start and end markers:

        lines   x x S x E   x E   S x S E   S x
        turns           ^         ^     ^   ^
        spans   --- -----         -------   ---
                lead head         piece 1   piece 2
    """
    markers = "array_compact(transform(lines.marker, (marker, at) -> if(marker > 0, at, NULL)))"
    transitions = f"""filter(markers, (at, i) ->
        lines[at].marker != coalesce(get(lines, get(markers, i - 1)).marker, {START}))"""

    def span_stop(piece: str) -> str:
        return f"coalesce(get(turns, 2 * {piece}) + 1, size(lines))"

    lead_stop = f"if(has_head, markers[0], {span_stop('0')})"
    spans = f"""array_prepend(
        transform(sequence(0, size(turns) >> 1), piece -> named_struct(
            'piece', piece, 'is_lead', false,
            'start', if(piece = 0, {lead_stop}, turns[2 * piece - 1]), 'stop', {span_stop("piece")})),
        named_struct('piece', 0, 'is_lead', true, 'start', 0, 'stop', {lead_stop}))"""
    return (
        blocks.selectExpr("*", f"explode(array({markers})) AS markers")
        .selectExpr("*", f"explode(array({transitions})) AS turns")
        .selectExpr(
            "*",
            f"get(lines, get(markers, 0)).marker <=> {START} AS has_head",
            "get(lines, try_element_at(markers, -1)).marker AS last_marker",
            "(size(turns) + 1) >> 1 AS n_ends",
        )
        .selectExpr("*", f"{spans} AS spans")
    )


def _scan_blocks(summaries: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
    return add_running_aggregates(
        summaries, ["archive"], ["block"], bucket_by_number("block"), **aggregates
    )


def _with_entry_state(summaries: DataFrame) -> DataFrame:
    """Add ``begins_open`` (the block starts inside a page) and ``n_closed`` (pages it closes)."""
    with_entry = _scan_blocks(summaries, entry=last_preceding("last_marker"))
    return with_entry.selectExpr("*", f"entry <=> {START} AS begins_open").selectExpr(
        "*", "greatest(n_ends - int(NOT (begins_open OR has_head)), 0) AS n_closed"
    )


def _compute_block_states(summaries: DataFrame) -> DataFrame:
    """Compute each block's ``begins_open``, the page number of its piece 0, and ``n_pages``."""
    with_page_counts = _scan_blocks(
        _with_entry_state(summaries),
        closed_before=sum_preceding("n_closed"),
        n_pages=sum_over_partition("n_closed"),
    )
    first_page_no = "closed_before - int(NOT (begins_open OR has_head)) AS first_no"
    return with_page_counts.selectExpr(
        "archive", "block", "begins_open", first_page_no, "n_pages"
    )


def _choose_bucket_count(lines: DataFrame) -> int:
    """Choose enough buckets for the input, such that each shuffle partition maps to one bucket."""
    spark = lines.sparkSession
    target_buckets = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(lines) // MIN_FILE_BYTES,
    )
    n_partitions = get_shuffle_partitions(spark)
    return next(
        (n for n in range(target_buckets, n_partitions) if n_partitions % n == 0),
        n_partitions,
    )


def _extract_page_fragments(
    lines: DataFrame, content: Column, value_template: str, block_lines: int
) -> DataFrame:
    """Return one row per page fragment, with its ``value`` and its archive's ``n_pages``.

    ``value`` is the SQL ``value_template`` with ``{}`` standing for the fragment's line contents.
    ``page_no`` is null for a fragment that is empty or outside any page, and equals ``n_pages`` for
    a page that is never closed. ``is_whole`` marks fragments that form a complete page on their own.
    """
    span_value = value_template.format(
        "slice(lines, span.start + 1, span.stop - span.start).content"
    )
    fragments_expr = f"""inline(transform(spans, span -> named_struct(
        'piece', span.piece, 'is_lead', span.is_lead,
        'value', if(span.start < span.stop, {span_value}, NULL))))"""
    summary_cols = ["archive", "block", "has_head", "last_marker", "n_ends"]
    fragments = _with_page_spans(group_into_blocks(lines, content, block_lines))
    fragments = fragments.selectExpr(_BLOCK_HASH_SQL, *summary_cols, fragments_expr)
    fragments = materialize_bucketed(
        fragments, "pieces", _choose_bucket_count(lines), _BLOCK_KEY
    )
    states = _compute_block_states(
        fragments.filter("is_lead").select(*summary_cols)
    ).selectExpr(_BLOCK_HASH_SQL, "*")
    return fragments.join(states.hint("shuffle_hash"), _BLOCK_KEY).selectExpr(
        "archive",
        "if(value IS NOT NULL AND (begins_open OR NOT is_lead), first_no + piece, NULL) AS page_no",
        "n_pages",
        "value",
        "struct(block, NOT is_lead) AS place",
        "piece < n_ends AND (piece > 0 OR NOT begins_open) AS is_whole",
    )


def _pages(
    lines: DataFrame, content: Column, merge_template: str, block_lines: int
) -> DataFrame:
    """Return one row per closed page, merging lines or fragments into ``value`` by ``merge_template``."""
    fragments = _extract_page_fragments(lines, content, merge_template, block_lines)
    closed_fragments = fragments.filter("page_no < n_pages")
    page_key = ["archive", "page_no", "n_pages"]
    merged_value = F.expr(
        merge_template.format("sort_array(collect_list(struct(place, value))).value")
    )
    multi_block_pages = (
        closed_fragments.filter("NOT is_whole").groupBy(*page_key).agg(merged_value)
    )
    return (
        closed_fragments.filter("is_whole")
        .select(*page_key, "value")
        .union(multi_block_pages)
    )


def frame_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Keep the lines inside pages, with their ``page_no`` and whether the page is ``complete``."""
    return (
        _extract_page_fragments(lines, F.struct("line_no", "line"), "{}", block_lines)
        .filter("page_no IS NOT NULL")
        .selectExpr("*", "inline(value)")
        .selectExpr(
            "archive", "line_no", "page_no", "line", "page_no < n_pages AS complete"
        )
    )


def flatten_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return ``archive``, ``page_no``, the archive's ``n_pages`` and ``page`` for each closed page.

    ``page`` contains the page's stripped lines joined by single spaces.
    """
    pages = _pages(lines, strip_controls("line"), "array_join({}, ' ')", block_lines)
    return pages.withColumnRenamed("value", "page")


def page_sizes(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Like ``flatten_lines``, but return the page's UTF-8 length ``n_bytes`` instead of its text."""
    pages = _pages(
        lines, F.octet_length(strip_controls("line")), _JOINED_BYTES_SQL, block_lines
    )
    return pages.withColumnRenamed("value", "n_bytes")


def compute_archive_totals(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Compute each archive's ``n_pages`` and total ``n_bytes`` when written one page per line."""
    fragments = _extract_page_fragments(
        lines, F.octet_length(strip_controls("line")), _JOINED_BYTES_SQL, block_lines
    )
    return fragments.groupBy("archive", "n_pages").agg(
        F.expr("sum(if(page_no < n_pages, value + 1, 0)) AS n_bytes")
    )


def audit_framing(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Count, per archive, the framing errors that silently drop or merge pages."""
    looks_like_marker = strip_controls("line").isin(START_TAG, END_TAG)
    summaries = _with_page_spans(
        group_into_blocks(lines, looks_like_marker, block_lines)
    ).selectExpr(
        "archive",
        "block",
        "has_head",
        "last_marker",
        "n_ends",
        "n_rows",
        "size(lines) AS n_lines",
        "size(filter(lines.line_no, line_no -> line_no >= 0)) AS n_expected",
        "element_at(lines, -1).line_no AS last_line_no",
        "spans[0].stop AS n_lead",
        "aggregate(spans, 0, (total, span) -> total + span.stop - span.start) AS n_spanned",
        "size(markers) AS n_markers",
        f"size(filter(markers, at -> lines[at].marker = {START})) AS n_starts",
        "size(array_remove(lines.content, false)) AS n_like_markers",
    )
    is_truncated = (
        f"max_by(last_marker, if(last_marker IS NULL, NULL, block)) <=> {START}"
    )
    agg_exprs = (
        "sum(n_lines) AS n_lines",
        "sum(n_rows - n_lines) AS n_repeats",
        "greatest(max(last_line_no), -1) - sum(n_expected) + 1 AS n_missing",
        "sum(n_closed) AS n_pages",
        "sum(n_lines - n_spanned + if(begins_open, 0, n_lead)) AS n_outside",
        "sum(n_markers - n_starts - n_closed) AS n_stray_ends",
        f"sum(n_starts - n_closed) - int({is_truncated}) AS n_nested_starts",
        "sum(n_like_markers - n_markers) AS n_near_markers",
        f"{is_truncated} AS cut_off",
    )
    block_states = _with_entry_state(materialize(summaries, "blocks"))
    return block_states.groupBy("archive").agg(*map(F.expr, agg_exprs))
