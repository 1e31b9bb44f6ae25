"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from broadsheet.queries.shared_sql import (
    BM25,
    DELIVERIES,
    FEED,
    IN_TOPIC_DATE_RANGE,
    IS_DATED,
    MERGED,
    MONTH,
    TOPIC_WORDS,
    top_five_hits,
    corpus,
    index,
    postings,
    term_counts,
    top_n_per_group,
)

STREAM_EXTRACT = f"WITH {FEED} SELECT DISTINCT * FROM feed_articles WHERE {IS_DATED}"

STREAM_LOAD_COLLECTION = f"WITH {MERGED} SELECT * EXCLUDE (batch_id) FROM merged"

STREAM_RELATED_ARTICLES = f"""
WITH {MERGED}, {index()}, {TOPIC_WORDS},
matches AS (
    SELECT topic_id, id, sum({BM25}) AS score
    FROM topic_words JOIN ({postings("merged")}) USING (term) LEFT JOIN frequencies USING (term)
    WHERE {IN_TOPIC_DATE_RANGE} GROUP BY ALL)
{top_five_hits("FROM matches WHERE score IS NOT NULL")}"""

STREAM_VOCABULARY = f"""
WITH {MERGED},
months AS (SELECT {MONTH} AS month_start, count(body_text) AS m FROM winners GROUP BY ALL),
monthly AS (
    SELECT {MONTH} AS month_start, term, sum(tf)::BIGINT AS term_count, count(*) AS doc_freq
    FROM ({term_counts("winners")}) GROUP BY ALL)
SELECT monthly.*, ln((m + 1) / (doc_freq + 1)) AS idf
FROM monthly JOIN months USING (month_start) WHERE doc_freq >= 2"""

STREAM_SECTION_COUNTS = f"""
WITH {DELIVERIES}
SELECT published_date, section, count(*) FILTER (delay <= 7) AS n_on_time, count(*) FILTER (delay > 7) AS n_late,
       max(delay)::INT AS max_delay_days
FROM (SELECT *, loaded_at::DATE - published_date AS delay FROM deliveries WHERE {IS_DATED}) GROUP BY ALL"""

STREAM_TRENDING_TERMS = f"""
WITH {corpus()}, {DELIVERIES},
timely AS (FROM deliveries WHERE loaded_at::DATE - published_date <= 7),
windows AS (
    SELECT window_start, term, count(*) AS n_rows
    FROM (SELECT published_date - unnest(range(7))::INT AS window_start, term FROM ({term_counts("timely", "row_id")}))
    GROUP BY ALL HAVING count(*) >= 2),
scored AS (
    SELECT windows.*, n_rows * ln(((SELECT count(*) FROM docs) + 1) / (coalesce(df, 0) + 1)) AS score
    FROM windows LEFT JOIN (SELECT term, count(*) AS df FROM counts GROUP BY term) USING (term))
SELECT window_start, word_rank, term, n_rows, score
FROM ({top_n_per_group("FROM scored", "window_start", "round(score, 6) DESC, term", "word_rank", 7)})"""

STREAM_TOPIC_ALERTS = f"""
WITH {DELIVERIES}, {TOPIC_WORDS}
SELECT topic_id, row_id, id, published_date, string_agg(term, ' ' ORDER BY term) AS matched_words
FROM topic_words JOIN ({postings("deliveries", "row_id, id")}) USING (term) WHERE {IN_TOPIC_DATE_RANGE} GROUP BY ALL"""
