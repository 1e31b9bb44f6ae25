"""DuckDB SQL for the individual steps of the extract and trend jobs."""

from broadsheet.queries import search_sql, terms_sql
from broadsheet.queries.shared_sql import (
    FEED,
    IN_2018,
    IN_NOVEMBER,
    IN_TOPIC_DATE_RANGE,
    IS_DATED,
    STORED,
    top_five_hits,
    corpus,
    tokens,
    parse_date_sql,
)
from broadsheet.schemas import FEED_COLUMNS

_CAST_EXPRESSIONS = {
    "row_no": "try_cast(row_no AS INT)",
    "is_hosted": "is_hosted",
    "web_publication_date": parse_date_sql("web_publication_date"),
}
_FEED_SELECT_LIST = ", ".join(
    f"""{_CAST_EXPRESSIONS.get(name, f"nullif({name}, '')")} AS {name}"""
    for name in FEED_COLUMNS
)

CSV_SCAN = f"SELECT {_FEED_SELECT_LIST} FROM news_feed"

PARSE_DATE = f"SELECT id, web_publication_date, {parse_date_sql('web_publication_date')} AS published_date FROM news_feed"

CLEAN_TITLE = f"WITH {FEED} SELECT id, web_title, title FROM feed_rows"

CLEAN_BODY = f"WITH {FEED} SELECT id, whole_body AS body_text FROM feed_rows"

TRUNCATE_BODY = f"""
WITH {FEED} SELECT id, whole_body[:32766] AS body_text, length(whole_body)::INT AS chars_before FROM feed_rows"""

ARTICLE_PROJECT = f"WITH {FEED} SELECT * FROM projected"

DROP_EMPTY_BODY = f"WITH {FEED} SELECT * FROM feed_articles"

DATE_RANGE_FILTER = f"{DROP_EMPTY_BODY} WHERE {IN_2018}"

TIMESTAMP_TO_DATE = f"WITH {STORED} SELECT id, published_date FROM stored"

DECODE_ARTICLE = f"WITH {STORED} SELECT * FROM stored WHERE {IS_DATED}"

SORT_BY_DATE = f"""
SELECT id, published_date, row_number() OVER (ORDER BY published_date DESC, id) - 1 AS place FROM ({DECODE_ARTICLE})"""

COLLECTION_SCAN = f"{DECODE_ARTICLE} AND {IN_NOVEMBER}"

RESULT_PROJECT = f"SELECT title, published_date, url, section FROM ({DECODE_ARTICLE})"

ARTICLE_COUNT = f"SELECT count(*) AS n_articles, count(*) FILTER ({IN_NOVEMBER}) AS n_in_range FROM ({DECODE_ARTICLE})"

TOKENIZE = rf"""
SELECT id, {tokens()} AS words,
       CASE WHEN regexp_full_match(body_text, '[ \t-\r]+') THEN []
            ELSE regexp_split_to_array(regexp_replace(lower(body_text), '[ \t-\r]+$', ''), '[ \t-\r]') END AS pieces
FROM ({DECODE_ARTICLE})"""

REMOVE_STOP_WORDS = f"SELECT id, filtered_words FROM ({terms_sql.TOKENIZE_ARTICLES})"

NULL_TOKEN_AUDIT = f"""
SELECT count(*) - count(words) AS n_null_words, count(*) - count(filtered_words) AS n_null_filtered_words
FROM ({terms_sql.TOKENIZE_ARTICLES})"""

COUNT_VECTORS = (
    f"WITH {corpus(IN_NOVEMBER)} SELECT id, term_id, tf AS term_count FROM weights"
)

IDF_WEIGHTS = f"WITH {corpus(IN_NOVEMBER)} SELECT term_id, term, idf FROM vocabulary"

INDEX_DOCUMENTS = f"WITH {corpus()} SELECT id, row_number() OVER (ORDER BY id) - 1 AS doc_no FROM docs"

SEARCH_DATE_FILTER = f"""
WITH {STORED} SELECT topic_id, id, published_date FROM tracked_topics JOIN stored ON {IN_TOPIC_DATE_RANGE}"""

KEYWORD_MATCH = f"""
SELECT topic_id, id, string_split(matched_words, ' ') AS matched_words FROM ({search_sql.TOPIC_MATCH_SCORES})"""

TOP_ARTICLES = top_five_hits(search_sql.TOPIC_MATCH_SCORES)
