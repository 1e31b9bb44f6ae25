"""DuckDB SQL for the feed, load and collection queries."""

from broadsheet.queries.shared_sql import (
    DELIVERIES,
    FEED,
    IN_2018,
    IN_NOVEMBER,
    IS_DATED,
    MERGED,
    MONTH,
    STORED,
    clean_text_sql,
    parse_date_sql,
)

_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_RECORDS = f"""
records AS (
    SELECT *, regexp_full_match(csv_text, '{_FIELD}(?:,{_FIELD})*') AS well_formed,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || csv_text, ',{_FIELD}', 1)] AS f,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS INT) END AS row_no,
           CASE lower(f[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_hosted,
           {parse_date_sql("f[11]")} AS web_publication_date
    FROM feed_records WHERE record_no > 1)"""

PARSE_FEED_CSV = f"""
WITH {_RECORDS}
SELECT record_id, row_no, f[2] AS api_url, f[3] AS body_text, f[4] AS id, is_hosted, f[6] AS pillar_id,
       f[7] AS pillar_name, f[8] AS section_id, f[9] AS section_name, f[10] AS content_type, web_publication_date,
       f[12] AS web_title, f[13] AS web_url, f[14] AS filtered_body_text
FROM records WHERE well_formed AND csv_text <> ''"""

QUARANTINE_FEED_RECORDS = f"""
WITH {_RECORDS}
SELECT record_id, file_name, record_no,
       CASE WHEN csv_text = '' THEN 'blank'
            WHEN NOT well_formed THEN 'quoting'
            WHEN is_header THEN 'header'
            WHEN len(f) < 14 THEN 'too_few'
            WHEN len(f) > 14 THEN 'too_many'
            WHEN f[1] IS NOT NULL AND row_no IS NULL THEN 'bad_integer'
            WHEN f[5] IS NOT NULL AND is_hosted IS NULL THEN 'bad_boolean'
            WHEN f[11] IS NOT NULL AND web_publication_date IS NULL THEN 'bad_date' END AS reason,
       csv_text
FROM records
LEFT JOIN (SELECT DISTINCT file_name, csv_text, true AS is_header FROM feed_records WHERE record_no = 1)
    USING (file_name, csv_text)
WHERE reason IS NOT NULL"""

EXTRACT_ARTICLES = f"WITH {FEED} SELECT * FROM feed_articles WHERE {IN_2018}"

EXTRACT_AUDIT = f"""
WITH {FEED}
SELECT section,
       CASE WHEN raw_body IS NULL THEN 'no_body' WHEN whole_body = '' THEN 'cleaned_away'
            WHEN published_date IS NULL THEN 'no_date' WHEN {IN_2018} THEN 'kept' ELSE 'out_of_range' END AS outcome,
       count(*) AS n_rows, count(*) - count(web_title) AS n_untitled, count(*) - count(id) AS n_keyless,
       count(*) FILTER (length(whole_body) > 32766) AS n_cut,
       coalesce(sum(length(raw_body) - length({clean_text_sql("raw_body")})), 0)::BIGINT AS chars_deleted
FROM feed_rows GROUP BY ALL"""

LOAD_COLLECTION = f"WITH {MERGED} SELECT * EXCLUDE (row_id) FROM merged"

EXTRACT_AND_LOAD = f"""
WITH {FEED}, {STORED},
winners AS (
    SELECT * FROM feed_articles WHERE id IS NOT NULL AND {IN_2018}
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY published_date DESC, title DESC, body_text DESC, url DESC NULLS LAST, section DESC NULLS LAST) = 1)
SELECT *, CASE WHEN id IN (SELECT id FROM stored) THEN 'replaced' ELSE 'inserted' END AS action FROM winners
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN winners USING (id)"""

BACKFILL_COLLECTION = f"""
WITH {FEED},
counted AS (
    SELECT id, {MONTH} AS month_start, max(month_start) OVER (PARTITION BY id) AS last_month
    FROM feed_articles WHERE id IS NOT NULL AND year(published_date) BETWEEN 2016 AND 2018)
SELECT month_start, count(*) AS n_extracted, count(DISTINCT id) FILTER (month_start = last_month) AS n_stored
FROM counted GROUP BY ALL"""

OVERWRITE_COLLECTION = f"WITH {STORED} SELECT * FROM stored WHERE {IN_2018}"

EXPORT_COLLECTION = f"""
WITH {STORED}
SELECT row_number() OVER (ORDER BY published_date DESC, id) AS file_position, id, published_date,
       coalesce(length(title), 0)::INT AS title_chars, coalesce(length(body_text), 0)::INT AS body_chars
FROM stored WHERE {IS_DATED}"""

LOAD_CHANGE_REPORT = f"""
WITH {STORED}, {DELIVERIES},
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY batch_id, id ORDER BY published_date DESC NULLS LAST, row_id DESC) AS place
    FROM deliveries),
history AS (
    SELECT batch_id, id, (published_date, title, body_text, url, section) AS content, {MONTH} AS month_start,
           row_number() OVER versions > 1 AS has_previous,
           lag(content) OVER versions IS DISTINCT FROM content AS differs,
           lag(month_start) OVER versions IS DISTINCT FROM month_start AS moved
    FROM (FROM placed WHERE id IS NOT NULL AND place = 1 UNION ALL BY NAME FROM stored)
    WINDOW versions AS (PARTITION BY id ORDER BY batch_id NULLS FIRST))
SELECT batch_id, count(*) AS n_rows, count(*) - count(id) AS n_keyless, count(id) FILTER (place > 1) AS n_superseded,
       count(*) FILTER (place = 1 AND NOT has_previous) AS n_inserted,
       count(*) FILTER (place = 1 AND has_previous AND NOT differs) AS n_unchanged,
       count(*) FILTER (place = 1 AND has_previous AND differs) AS n_updated,
       count(*) FILTER (place = 1 AND has_previous AND moved) AS n_moved
FROM placed LEFT JOIN history USING (batch_id, id) GROUP BY batch_id"""

RECONCILE_FEED_COLLECTION = f"""
WITH {FEED}, {STORED},
versions AS (SELECT DISTINCT * FROM feed_articles WHERE id IS NOT NULL AND {IN_2018}),
sourced AS (SELECT id, count(*) AS n, max(published_date) AS feed_date FROM versions GROUP BY id)
SELECT id,
       CASE WHEN n IS NULL THEN 'unsourced'
            WHEN id NOT IN (SELECT id FROM stored) THEN 'missing'
            WHEN published_date = feed_date AND id IN (SELECT id FROM (FROM versions INTERSECT FROM stored))
            THEN 'current' ELSE 'stale' END AS status,
       coalesce(n, 0) AS n_versions, feed_date, published_date AS stored_date
FROM sourced FULL JOIN stored USING (id) WHERE n IS NOT NULL OR {IN_2018}"""

COLLECTION_CALENDAR = f"""
WITH {STORED},
calendar AS (
    SELECT unnest(generate_series(min(published_date), max(published_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM stored),
days AS (
    SELECT calendar_date, count(id) AS n_articles, count(DISTINCT section) AS n_sections,
           sum(count(id)) OVER (ORDER BY calendar_date) AS articles_so_far
    FROM calendar LEFT JOIN stored ON published_date = calendar_date GROUP BY calendar_date)
SELECT calendar_date, n_articles, n_sections,
       sum(n_articles) OVER (ORDER BY calendar_date ROWS 6 PRECEDING)::BIGINT AS n_last_7_days,
       if(n_articles > 0, 0, count(*) OVER (PARTITION BY articles_so_far) - 1)::INT AS gap_days
FROM days"""

SECTION_COUNTS = f"""
WITH {STORED}
SELECT section, count(*) AS n_articles, count(*) FILTER ({IN_NOVEMBER}) AS n_in_range,
       sum(count(*)) OVER ()::BIGINT AS n_total
FROM stored WHERE {IS_DATED} GROUP BY section"""

RESOLVE_RUN_REQUESTS = f"""
WITH {FEED}, {STORED},
filled AS (
    SELECT request_id, run_mode,
           coalesce(start_text, if(run_mode = 'extract', '2018-01-01', '2018-11-01')) AS first_text,
           coalesce(end_text, if(run_mode = 'extract', '2019-01-01', '2018-12-01')) AS last_text,
           if(length(first_text) = 10, {parse_date_sql("first_text")}, NULL) AS start_date,
           if(length(last_text) = 10, {parse_date_sql("last_text")}, NULL) AS end_date,
           coalesce(n_topics, 5) AS n_topics, coalesce(n_words, 7) AS n_words, coalesce(n_articles, 5) AS n_articles
    FROM run_requests),
judged AS (
    SELECT request_id,
           CASE WHEN run_mode IS NULL OR run_mode NOT IN ('extract', 'trend') THEN 'bad_mode'
                WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
                WHEN least(n_topics, n_words, n_articles) < 1 THEN 'bad_size' ELSE 'ok' END AS status
    FROM filled),
inputs AS (
    SELECT 'trend' AS run_mode, published_date FROM stored
    UNION ALL SELECT 'extract', published_date FROM feed_articles),
sized AS (
    SELECT *, 'ok' AS status,
           (SELECT count(*) FROM inputs
            WHERE inputs.run_mode = filled.run_mode AND published_date >= start_date AND published_date < end_date
           ) AS n_in_range
    FROM filled)
SELECT request_id, status, start_date, end_date, n_topics, n_words, n_articles, n_in_range
FROM judged LEFT JOIN sized USING (request_id, status)"""
