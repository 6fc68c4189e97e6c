"""DuckDB reference implementations of the corpus queries expressible in SQL, independent of the operators' algorithms."""

_WORDS_CTE = r"""
texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents)"""

EXACT_DEDUP_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY length DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests"""

# Covers only the first four output columns; removed spans and repeat levels are verified by brute force.
PASSAGE_DEDUP_SQL = f"""WITH {_WORDS_CTE},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed),
copied AS (SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_copied FROM windows),
covered AS (
    SELECT *, bool_or(is_copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM copied)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
