"""DuckDB SQL reference implementations of the dump line jobs, used by tests to verify results."""

FRAMING_CTE = """
WITH marked AS (
    SELECT archive, line_no, line, count(*) AS n_rows,
           CASE line WHEN '  <page>' THEN 'start' WHEN '  </page>' THEN 'end' END AS marker,
           regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS stripped
    FROM dump_lines GROUP BY archive, line_no, line
), states AS (
    SELECT *, coalesce(last_value(marker IGNORE NULLS) OVER (
               PARTITION BY archive ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'start', false) AS was_open
    FROM marked
), numbered AS (
    SELECT *, CASE WHEN was_open OR marker = 'start' THEN
               count(*) FILTER (marker = 'start' AND NOT was_open)
                   OVER (PARTITION BY archive ORDER BY line_no) - 1 END AS page_no
    FROM states
), framed AS (
    SELECT *, page_no IS NOT NULL AND
           count(*) FILTER (marker = 'end') OVER (PARTITION BY archive, page_no) > 0 AS complete
    FROM numbered
), flattened AS (
    SELECT archive, page_no, string_agg(stripped, ' ' ORDER BY line_no) AS page
    FROM framed WHERE complete GROUP BY archive, page_no
)"""

_PAGE_LAYOUT_CTE = f"""{FRAMING_CTE}, capped AS (
    SELECT *, regexp_replace(archive, '\\.bz2$', '') AS stem,
           unnest([1000000, 45]::BIGINT[]) AS max_pages
    FROM flattened
), placed AS (
    SELECT *, page_no // max_pages AS part_no, strlen(page) + 1 AS n_bytes,
           CASE WHEN max(page_no) OVER (PARTITION BY archive) < max_pages THEN stem
                ELSE printf('%s-part-%05d', stem, page_no // max_pages) END AS file_name
    FROM capped
)"""

PAGE_LINES = f"""{FRAMING_CTE}
SELECT archive, line_no, page_no, line, complete FROM framed WHERE page_no IS NOT NULL
"""

FLATTENED_PAGES = f"""{FRAMING_CTE}
SELECT archive, page_no, page FROM flattened
"""

FRAMING_FAULTS = f"""{FRAMING_CTE}
SELECT archive, count(*) AS n_lines, sum(n_rows - 1)::BIGINT AS n_repeats,
       max(line_no) + 1 - count(*) AS n_missing,
       count(DISTINCT page_no) FILTER (complete) AS n_pages,
       count(*) FILTER (page_no IS NULL) AS n_outside,
       count(*) FILTER (marker = 'end' AND NOT was_open) AS n_stray_ends,
       count(*) FILTER (marker = 'start' AND was_open) AS n_nested_starts,
       count(*) FILTER (marker IS NULL AND stripped IN ('<page>', '</page>')) AS n_near_markers,
       bool_or(page_no IS NOT NULL AND NOT complete) AS cut_off
FROM framed GROUP BY archive
"""

PART_FILES = f"""{_PAGE_LAYOUT_CTE}
SELECT archive, part_no, file_name, count(*) AS n_pages, sum(n_bytes)::BIGINT AS n_bytes,
       md5(string_agg(page || chr(10), '' ORDER BY page_no)) AS md5
FROM placed WHERE max_pages = 45 GROUP BY archive, part_no, file_name
"""

PAGE_INDEX = f"""{_PAGE_LAYOUT_CTE}
SELECT max_pages, archive, page_no, part_no, file_name, page_no % max_pages AS line_in_file,
       (sum(n_bytes) OVER (PARTITION BY max_pages, archive, part_no ORDER BY page_no)
           - n_bytes)::BIGINT AS byte_offset,
       n_bytes
FROM placed
"""

PART_COUNTS = f"""{_PAGE_LAYOUT_CTE}
SELECT archive, max_pages, count(page_no) AS n_pages, count(DISTINCT part_no) AS n_parts,
       coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT archive, unnest([1000000, 45]::BIGINT[]) AS max_pages FROM dump_lines)
LEFT JOIN placed USING (archive, max_pages)
GROUP BY archive, max_pages
"""

LARGEST_PAGES = f"""{FRAMING_CTE}
SELECT archive,
       (row_number() OVER (PARTITION BY archive ORDER BY strlen(page) DESC, page_no))::INT
           AS size_rank,
       page_no, strlen(page) AS n_bytes,
       strlen(page) / sum(strlen(page)) OVER (PARTITION BY archive) AS share
FROM flattened QUALIFY size_rank <= 10
"""
