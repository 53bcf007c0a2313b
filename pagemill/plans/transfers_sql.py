"""DuckDB reference queries that the tests use to verify the transfer jobs."""

ATTEMPTS_CTE = """
WITH attempts AS (
    SELECT DISTINCT * REPLACE (started_at AT TIME ZONE 'UTC' AS started_at,
                               finished_at AT TIME ZONE 'UTC' AS finished_at),
           finished_at IS NOT NULL AND error_text IS NULL
               AND content_type IS NOT DISTINCT FROM 'application/octet-stream' AS accepted
    FROM transfers
)"""

OUTCOMES = f"""{ATTEMPTS_CTE}
SELECT run_id, archive, count(*) AS n_attempts,
       CASE WHEN bool_or(accepted) THEN 'ok' WHEN bool_or(attempt >= 3) THEN 'exhausted'
            ELSE 'open' END AS outcome,
       coalesce(sum(n_bytes) FILTER (NOT accepted), 0)::BIGINT AS wasted_bytes,
       epoch_us(max(finished_at)) // 1000 - epoch_us(min(started_at)) // 1000 AS elapsed_ms
FROM attempts GROUP BY run_id, archive
"""

FAILURE_CAUSES = f"""{ATTEMPTS_CTE}, failures AS (
    SELECT *, split_part(error_text, chr(10), 1) AS message, EXISTS (
        FROM attempts later WHERE later.accepted AND later.run_id = own.run_id
            AND later.archive = own.archive AND later.started_at > own.started_at
    ) AS made_good
    FROM attempts own WHERE NOT accepted
)
SELECT mirror,
       CASE WHEN finished_at IS NULL THEN 'worker died'
            WHEN error_text IS NULL THEN 'wrong content type'
            ELSE regexp_replace(message, '(https?|ftp|file)://[^ ]*', 'URL', 'g') END AS cause,
       count(*) AS n_failed, count(*) FILTER (made_good) AS n_made_good,
       coalesce(sum(n_bytes), 0)::BIGINT AS wasted_bytes, max(started_at) AS last_at
FROM failures GROUP BY ALL
"""

RUN_SUMMARIES = f"""{ATTEMPTS_CTE}, timed AS (
    SELECT *, epoch_us(started_at) // 1000 AS from_ms,
           epoch_us(greatest(started_at, finished_at)) // 1000 AS to_ms
    FROM attempts
), runs AS (
    SELECT run_id, count(DISTINCT archive) AS n_archives,
           n_archives - count(DISTINCT archive) FILTER (accepted) AS n_failed,
           coalesce(sum(n_bytes) FILTER (accepted), 0)::BIGINT AS n_bytes,
           max(to_ms) - min(from_ms) AS wall_ms
    FROM timed GROUP BY run_id
), slots AS (
    SELECT run_id, slot, max(to_ms) - min(from_ms) AS span FROM timed GROUP BY run_id, slot
)
SELECT runs.*, first(slot ORDER BY span DESC, slot) AS slowest_slot, max(span) AS slowest_ms,
       max(span) / nullif(avg(span), 0) AS imbalance
FROM runs JOIN slots USING (run_id) GROUP BY ALL
"""

DAILY_HEALTH = f"""{ATTEMPTS_CTE}, days AS (
    SELECT mirror, started_at::DATE AS day, count(*) AS n_attempts,
           count(*) FILTER (NOT accepted) AS n_failed,
           sum(n_bytes) FILTER (timed)
               / (sum(epoch_us(finished_at) - epoch_us(started_at)) FILTER (timed) / 1e6)
               AS bytes_per_s
    FROM (SELECT *, accepted AND n_bytes IS NOT NULL AND finished_at > started_at AS timed
          FROM attempts)
    GROUP BY ALL
)
SELECT *, sum(n_failed) OVER recent / sum(n_attempts) OVER recent AS failure_rate_7d
FROM days WINDOW recent AS (PARTITION BY mirror ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""

DAILY_PEAKS = f"""{ATTEMPTS_CTE}, spans AS (
    SELECT * FROM attempts WHERE finished_at > started_at
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY mirror ORDER BY instant) AS n_open
    FROM (SELECT mirror, started_at AS instant, 1 AS step FROM spans
          UNION ALL SELECT mirror, finished_at, -1 FROM spans)
)
SELECT mirror, instant::DATE AS day, max(n_open)::BIGINT AS peak,
       first(instant ORDER BY n_open DESC, instant) AS peak_at
FROM levels WHERE step = 1 GROUP BY ALL
"""

OUTAGES = f"""{ATTEMPTS_CTE}, islands AS (
    SELECT *, lead(started_at) OVER in_order AS next_at,
           row_number() OVER in_order - row_number() OVER (
               PARTITION BY mirror, accepted ORDER BY started_at, transfer_id) AS island
    FROM attempts WINDOW in_order AS (PARTITION BY mirror ORDER BY started_at, transfer_id)
)
SELECT mirror, first(transfer_id ORDER BY started_at, transfer_id) AS first_transfer_id,
       min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n_failed,
       count(DISTINCT run_id) AS n_runs,
       last(next_at ORDER BY started_at, transfer_id) AS recovered_at
FROM islands WHERE NOT accepted GROUP BY mirror, island HAVING count(*) >= 5
"""
