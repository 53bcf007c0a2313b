"""DuckDB reference queries that the tests use to verify the store jobs."""

_PATH_COMPONENTS_CTE = """
WITH entries AS (SELECT *, regexp_extract_all(path, '[^/]+') AS components FROM store_files)"""

ROOT_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{root}' AS root, count(*) FILTER (NOT is_dir) AS n_files,
           count(*) FILTER (is_dir) AS n_dirs,
           coalesce(sum(length) FILTER (NOT is_dir), 0)::BIGINT AS n_bytes
    FROM store_files WHERE '{root}' IN ('/', path) OR starts_with(path, '{root}/')"""
    for root in ("/", "/store", "/staging")
)

USAGE_BY_CHILD = f"""{_PATH_COMPONENTS_CTE}
SELECT components[1] AS child, count(*) FILTER (NOT is_dir) AS n_files,
       coalesce(sum(length) FILTER (NOT is_dir), 0)::BIGINT AS n_bytes
FROM entries WHERE len(components) > 0 GROUP BY child
"""

USAGE_BY_DIRECTORY = f"""{_PATH_COMPONENTS_CTE}
SELECT '/' || coalesce(array_to_string(components[1:depth], '/'), '') AS directory,
       depth::INT AS depth, count(*) FILTER (NOT is_dir) AS n_files,
       coalesce(sum(length) FILTER (NOT is_dir), 0)::BIGINT AS n_bytes,
       count(*) FILTER (NOT is_dir AND length < 1048576) AS n_small,
       max(modified_at AT TIME ZONE 'UTC') FILTER (NOT is_dir) AS newest_at
FROM (SELECT *, unnest(range(len(components) + is_dir::INT)) AS depth FROM entries)
GROUP BY ALL
"""

PART_VERDICTS = """
WITH published AS (
    SELECT regexp_replace(path[8:], '-part-[0-9]{5,9}$', '') AS stem, length,
           try_cast(regexp_extract(path, '-part-([0-9]{5,9})$', 1) AS BIGINT) AS part_no
    FROM store_files WHERE NOT is_dir AND regexp_full_match(path, '/store/[^/]+')
)
SELECT stem, bool_or(part_no IS NULL) AS has_bare, count(DISTINCT part_no) AS n_parts,
       coalesce(max(part_no) + 1 - n_parts, 0) AS n_missing,
       count(*) FILTER (length = 0) AS n_empty,
       CASE WHEN has_bare AND n_parts > 0 THEN 'mixed' WHEN n_missing > 0 THEN 'gap'
            WHEN n_parts = 1 THEN 'lone_part' WHEN n_empty > 0 THEN 'empty_file'
            ELSE 'ok' END AS verdict
FROM published WHERE starts_with(stem, 'enwiki-') GROUP BY stem
"""

FILE_VERDICTS = """
WITH contents AS (
    SELECT file_name, count(*) AS n_lines, sum(strlen(page) + 1)::BIGINT AS n_bytes,
           count(*) FILTER (page NOT LIKE '<page>%</page>') AS n_broken
    FROM stored_pages GROUP BY file_name
)
SELECT contents.*, length AS inventory_bytes,
       CASE WHEN path IS NULL THEN 'absent' WHEN length IS NULL THEN 'unknown_length'
            WHEN length != n_bytes THEN 'wrong_length' WHEN n_broken > 0 THEN 'broken_lines'
            ELSE 'ok' END AS verdict
FROM contents LEFT JOIN store_files ON path = '/store/' || file_name AND NOT is_dir
"""

BUNDLE_INDEX = """
WITH files AS (
    SELECT file_name, string_agg(page || chr(10), '' ORDER BY line_no) AS content
    FROM stored_pages GROUP BY file_name
), bundled AS (
    SELECT file_name, strlen(content) AS n_bytes, md5(content) AS md5,
           (sum(strlen(content)) OVER (ORDER BY file_name) - n_bytes)::BIGINT // 262144 AS bundle_no
    FROM files
)
SELECT file_name, bundle_no,
       (sum(n_bytes) OVER (PARTITION BY bundle_no ORDER BY file_name) - n_bytes)::BIGINT
           AS byte_offset,
       n_bytes, md5
FROM bundled
"""
