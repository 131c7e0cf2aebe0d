"""Brute-force DuckDB reference queries for the corpus jobs that have a single correct result."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder,
           strlen(payload) >= 100 AND page_id <> holder AS revisits
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN holder END AS refers_to
FROM payloads
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS words, least(len(words), 10) AS width
    FROM benchmark),
item_windows AS (
    SELECT item_id, width, words[first:first + width - 1] AS phrase
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(first) WHERE width > 0),
doc_windows AS (
    SELECT doc_id, first, words[first:first + width - 1] AS phrase
    FROM docs, (SELECT DISTINCT width FROM item_windows), unnest(range(1, len(words) - width + 2)) AS starts(first)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS place
    FROM doc_windows JOIN item_windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(hits.items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

EXACT_DUPLICATES = r"""
WITH docs AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM docs WINDOW same AS (PARTITION BY content)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, words[first:first + 1] AS shingle
    FROM docs, unnest(range(1, greatest(len(words), 2))) AS starts(first) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents),
phrases AS (
    SELECT doc_id, first, min(doc_id) OVER (PARTITION BY array_to_string(words[first:first + 49], ' ')) AS earliest
    FROM docs, unnest(range(1, len(words) - 48)) AS starts(first)),
removed AS (SELECT DISTINCT doc_id, unnest(range(first, first + 50)) AS place FROM phrases WHERE earliest < doc_id),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
