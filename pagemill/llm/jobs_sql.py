"""Brute-force reference implementations of the jobs in DuckDB SQL."""

SUBSTRING_DEDUP_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    numbered AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS phrase
        FROM numbered
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    judged AS (
        SELECT *, width = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS is_repeat
        FROM windows),
    covered AS (
        SELECT doc_id, place, word,
               bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) gone
        FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""

WARC_REVISITS_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
           if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', first_id, NULL) AS refers_to
    FROM payloads
"""

EXACT_TOP_K_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id AND len(q.vector) = len(c.vector)
        WHERE q.vec_id % 50 = 0)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scored
    QUALIFY rank <= 5
"""
