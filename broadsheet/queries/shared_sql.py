"""Shared fragments of the DuckDB reference SQL, which defines each query's expected output as simply as possible."""

from __future__ import annotations

IN_2018 = "published_date >= DATE '2018-01-01' AND published_date < DATE '2019-01-01'"
IN_NOVEMBER = (
    "published_date >= DATE '2018-11-01' AND published_date < DATE '2018-12-01'"
)
IS_DATED = "published_date IS NOT NULL"
MONTH = "date_trunc('month', published_date)::DATE"
ENGLISH_STOP_WORDS = "(SELECT lower(word) FROM stop_words WHERE list_name = 'english')"


def tokens(text: str = "body_text") -> str:
    return rf"regexp_extract_all(lower({text}), '[^ \t\n\x0b\f\r]+')"


def clean_text_sql(text: str) -> str:
    return rf"regexp_replace({text}, '[^a-zA-Z0-9 \n]', '', 'g')"


def parse_date_sql(text: str) -> str:
    return f"""CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}($|[T ])') AND {text}[:4] <> '0000'
                    THEN try_cast({text}[:10] AS DATE) END"""


def top_n_per_group(
    query: str, partition_by: str, order_by: str, rank_col: str, limit: int | str
) -> str:
    """Build SQL that selects the top ``limit`` rows per group from ``query``."""
    return f"""SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT AS {rank_col}
               FROM ({query}) QUALIFY {rank_col} <= {limit}"""


STORED = "stored AS (SELECT id, published_date::DATE AS published_date, title, body_text, url, section FROM articles)"

FEED = f"""
feed_rows AS (
    SELECT nullif(id, '') AS id, {parse_date_sql("web_publication_date")} AS published_date,
           coalesce({clean_text_sql("nullif(web_title, '')")}, 'N/A') AS title, nullif(web_title, '') AS web_title,
           nullif(body_text, '') AS raw_body, trim({clean_text_sql("raw_body")}, ' ' || chr(10)) AS whole_body,
           nullif(web_url, '') AS url, nullif(section_name, '') AS section
    FROM news_feed),
projected AS (SELECT id, published_date, title, whole_body[:32766] AS body_text, url, section FROM feed_rows),
feed_articles AS (SELECT * FROM projected WHERE body_text <> '')"""

MERGED = f"""{STORED},
winners AS (
    SELECT id, published_date, title, body_text, url, section, batch_id, row_id
    FROM article_loads WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY batch_id DESC, published_date DESC NULLS LAST, row_id DESC) = 1),
merged AS (FROM winners UNION ALL SELECT *, NULL, NULL FROM stored ANTI JOIN winners USING (id))"""

DELIVERIES = "deliveries AS (SELECT DISTINCT * FROM article_loads)"


def term_counts(
    source: str, key: str = "id", stop_list: str = ENGLISH_STOP_WORDS
) -> str:
    """Build SQL for each document's term frequencies (``tf``), with its publication date and section."""
    return f"""SELECT {key}, published_date, section, term, count(*)::INT AS tf
               FROM (SELECT {key}, published_date, section, unnest({tokens()}) AS term FROM {source})
               WHERE term NOT IN {stop_list} GROUP BY ALL"""


def vocabulary(counts: str, documents: str) -> str:
    return f"""SELECT (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INT AS term_id, term,
                      sum(tf)::BIGINT AS term_count, count(*) AS doc_freq,
                      ln(((SELECT count(*) FROM {documents}) + 1) / (count(*) + 1)) AS idf
               FROM {counts} GROUP BY term HAVING count(*) >= 2 QUALIFY term_id < 262144"""


def corpus(condition: str = IS_DATED, stop_list: str = ENGLISH_STOP_WORDS) -> str:
    """Build the corpus CTEs: ``docs``, term ``counts``, ``vocabulary`` and TF-IDF ``weights``."""
    return f"""{STORED},
docs AS (SELECT * FROM stored WHERE body_text IS NOT NULL AND {condition}),
counts AS ({term_counts("docs", stop_list=stop_list)}),
vocabulary AS ({vocabulary("counts", "docs")}),
weights AS (SELECT counts.*, term_id, tf * idf AS tfidf FROM counts JOIN vocabulary USING (term))"""


def postings(source: str, key: str = "id") -> str:
    return f"""SELECT term, {key}, published_date, count(*)::INT AS tf, dl
               FROM (SELECT {key}, published_date, len(words)::INT AS dl, unnest(words) AS term
                     FROM (SELECT {key}, published_date, {tokens()} AS words FROM {source}))
               GROUP BY ALL"""


def index(source: str = "stored") -> str:
    """Build the inverted index CTEs (``postings``, ``frequencies``, ``totals``) for the articles in ``source``."""
    return f"""
postings AS ({postings(source)}),
frequencies AS (SELECT term, count(*) AS df FROM postings GROUP BY term),
totals AS (SELECT count(*) AS n_docs, avg(dl) AS avgdl FROM (SELECT DISTINCT id, dl FROM postings))"""


BM25 = """ln(1 + ((SELECT n_docs FROM totals) - coalesce(df, 0) + 0.5) / (coalesce(df, 0) + 0.5))
          * tf / (tf + 1.2 * (0.25 + 0.75 * dl / (SELECT avgdl FROM totals)))"""

TOPIC_WORDS = """
topic_words AS (
    SELECT DISTINCT topic_id, start_date, end_date, lower(word) AS term
    FROM (SELECT *, unnest(words) AS word FROM tracked_topics) WHERE word IS NOT NULL)"""

IN_TOPIC_DATE_RANGE = "published_date BETWEEN start_date AND end_date"


def top_five_hits(scores_query: str) -> str:
    ranked_query = top_n_per_group(
        scores_query, "topic_id", "round(score, 6) DESC, id", "hit_rank", 5
    )
    return f"SELECT topic_id, hit_rank, id, score FROM ({ranked_query})"
