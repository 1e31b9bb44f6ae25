"""DuckDB reference implementations of the corpus queries expressible in SQL, used by tests to verify results."""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN array_to_string(list(word) OVER (
                  PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING), ' ') END AS passage
    FROM words
), repeats AS (
    SELECT *, passage IS NOT NULL AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows
), judged AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id"""
