"""DuckDB SQL for the search queries and tracked-topic reports."""

from broadsheet.queries.shared_sql import (
    BM25,
    ENGLISH_STOP_WORDS,
    IN_TOPIC_DATE_RANGE,
    IS_DATED,
    MERGED,
    STORED,
    TOPIC_WORDS,
    top_five_hits,
    index,
    tokens,
    top_n_per_group,
)

_INDEXED = f"{STORED}, {index()}"

_MATCHES = f"""{_INDEXED}, {TOPIC_WORDS},
matches AS (
    SELECT topic_id, id, string_agg(term, ' ' ORDER BY term) AS matched_words, count(*)::INT AS n_matched,
           sum({BM25}) AS score
    FROM topic_words JOIN postings USING (term) JOIN frequencies USING (term) WHERE {IN_TOPIC_DATE_RANGE} GROUP BY ALL)"""

_WEIGHTED_WORDS = """
weighted_words AS (
    FROM (SELECT topic_id, start_date, end_date, unnest(words) AS word, unnest(weights) AS weight,
                 unnest(range(len(words))) AS place
          FROM tracked_topics)
    WHERE word IS NOT NULL AND isfinite(weight))"""

_BOOSTS = f"""{_WEIGHTED_WORDS},
boosts AS (
    SELECT topic_id, start_date, end_date, lower(word) AS term,
           sum(weight) / sum(sum(weight)) OVER (PARTITION BY topic_id) AS boost
    FROM weighted_words WHERE weight > 0 GROUP BY topic_id, start_date, end_date, term)"""

_IN_REQUEST_DATE_RANGE = "published_date BETWEEN coalesce(start_date, published_date) AND coalesce(end_date, published_date)"

BUILD_SEARCH_INDEX = (
    f"WITH {_INDEXED} SELECT * FROM postings JOIN frequencies USING (term)"
)

REFRESH_SEARCH_INDEX = f"""
WITH {MERGED}, {index("merged")}
SELECT term, count(*) AS df, sum(tf)::BIGINT AS total_tf, max(published_date) AS last_date,
       (SELECT n_docs FROM totals) AS n_docs, (SELECT avgdl FROM totals) AS avgdl
FROM postings GROUP BY term"""

TOPIC_MATCH_SCORES = f"WITH {_MATCHES} SELECT * FROM matches"

RELATED_ARTICLES = f"""
WITH {_MATCHES}
SELECT topic_id, hit_rank, id, score, title, published_date, url, section
FROM ({top_five_hits("FROM matches")}) JOIN stored USING (id)"""

WEIGHTED_RELATED_ARTICLES = f"""
WITH {_INDEXED}, {_BOOSTS},
matches AS (
    SELECT topic_id, id, sum(boost * {BM25}) AS score
    FROM boosts JOIN postings USING (term) JOIN frequencies USING (term) WHERE {IN_TOPIC_DATE_RANGE} GROUP BY ALL)
{top_five_hits("FROM matches")}"""

KEYWORD_SEARCH = f"""
WITH {_INDEXED},
wanted AS (SELECT *, unnest(list_distinct({tokens("query_text")})) AS term FROM search_requests),
matches AS (
    SELECT search_id, max_rows, id, sum({BM25}) AS score, count(*) OVER (PARTITION BY search_id) AS n_hits
    FROM wanted JOIN postings USING (term) JOIN frequencies USING (term) WHERE {_IN_REQUEST_DATE_RANGE}
    GROUP BY search_id, max_rows, id)
SELECT search_id, n_hits, hit_rank, id, score, title, published_date, url, section
FROM ({top_n_per_group("FROM matches", "search_id", "round(score, 6) DESC, id", "hit_rank", "coalesce(max_rows, 5)")})
JOIN stored USING (id)"""

SEARCH_STORED_INDEX = KEYWORD_SEARCH

PHRASE_SEARCH = f"""
WITH {STORED},
bodies AS (SELECT id, published_date, {tokens()} AS words FROM stored),
places AS (SELECT id, published_date, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM bodies),
phrases AS (SELECT *, {tokens("query_text")} AS phrase FROM search_requests),
wanted AS (SELECT *, len(phrase) AS size, unnest(phrase) AS word, generate_subscripts(phrase, 1) AS step FROM phrases),
starts AS (
    SELECT search_id, max_rows, size, id, place - step + 1 AS first_place
    FROM wanted JOIN places USING (word) WHERE {_IN_REQUEST_DATE_RANGE} GROUP BY ALL HAVING count(*) = size),
matches AS (
    SELECT search_id, max_rows, size, id, count(*)::INT AS n_occurrences, min(first_place)::INT AS first_position
    FROM starts GROUP BY ALL)
SELECT search_id, hit_rank, id, n_occurrences, first_position,
       array_to_string(words[greatest(first_position - 3, 1):first_position + size + 2], ' ') AS snippet
FROM ({top_n_per_group("FROM matches", "search_id", "n_occurrences DESC, id", "hit_rank", "coalesce(max_rows, 5)")})
JOIN bodies USING (id)"""

FORMAT_TOPIC_WORDS = f"""
WITH {_WEIGHTED_WORDS}
SELECT topic_id, row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, place)::INT AS word_rank, word, weight,
       if(weight < 0, '-', '') || round(abs(weight)::VARCHAR::DECIMAL(38, 24), 4)::VARCHAR AS weight_text
FROM weighted_words"""

EXPAND_TOPIC_WORDS = f"""
WITH {_MATCHES},
in_days AS (
    SELECT topic_id, id, matches.score IS NOT NULL AS is_match, count(*) OVER topic AS r,
           count(matches.score) OVER topic AS m
    FROM tracked_topics JOIN stored ON {IN_TOPIC_DATE_RANGE} LEFT JOIN matches USING (topic_id, id)
    WINDOW topic AS (PARTITION BY topic_id)),
held AS (
    SELECT topic_id, term, r, m, count(*) AS d, count(*) FILTER (is_match) AS n_matching
    FROM in_days JOIN postings USING (id) WHERE term NOT IN {ENGLISH_STOP_WORDS} GROUP BY ALL),
candidates AS (
    SELECT topic_id, term, n_matching, n_matching * ln((n_matching * r) / (d * m)) AS score
    FROM held ANTI JOIN topic_words USING (topic_id, term) WHERE n_matching >= 2 AND n_matching * r > d * m)
SELECT topic_id, word_rank, term, n_matching, score
FROM ({top_n_per_group("FROM candidates", "topic_id", "round(score, 6) DESC, term", "word_rank", 7)})"""

ASSIGN_ARTICLES_TO_TOPICS = f"""
WITH {_MATCHES}
SELECT id, topic_id, score, count(topic_id) OVER (PARTITION BY id)::INT AS n_topics
FROM stored LEFT JOIN matches USING (id) WHERE {IS_DATED}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, topic_id) = 1"""

TRACKED_TOPIC_MIXTURES = f"""
WITH RECURSIVE {_INDEXED}, {_BOOSTS},
meetings AS (SELECT id, topic_id, term, tf, boost FROM boosts JOIN postings USING (term) WHERE {IN_TOPIC_DATE_RANGE}),
shares(iteration, id, topic_id, share) AS (
    SELECT DISTINCT 0, id, topic_id, 1::DOUBLE FROM meetings
    UNION ALL
    SELECT iteration + 1, id, topic_id, sum(part) / sum(sum(part)) OVER (PARTITION BY id)
    FROM (SELECT *, tf * share * boost / sum(share * boost) OVER (PARTITION BY id, term) AS part
          FROM shares JOIN meetings USING (id, topic_id) WHERE iteration < 20)
    GROUP BY iteration, id, topic_id)
SELECT id, topic_id, share FROM shares WHERE iteration = 20"""

TOPIC_TIMELINE = f"""
WITH {_INDEXED}, {TOPIC_WORDS},
weeks AS (
    SELECT date_trunc('week', published_date)::DATE AS week_start, count(*) AS n_articles
    FROM stored WHERE {IS_DATED} GROUP BY ALL),
mentions AS (
    SELECT topic_id, date_trunc('week', published_date)::DATE AS week_start, count(DISTINCT id) AS n
    FROM topic_words JOIN postings USING (term) GROUP BY ALL),
shares AS (
    SELECT topic_id, week_start, n_articles, coalesce(n, 0) AS n_mentioning, n_mentioning / n_articles AS share
    FROM (SELECT topic_id, unnest(ARRAY(SELECT week_start FROM weeks)) AS week_start FROM tracked_topics)
    JOIN weeks USING (week_start) LEFT JOIN mentions USING (topic_id, week_start))
SELECT this.*, previous.share AS previous_share,
       this.n_mentioning > 0
       AND row_number() OVER (PARTITION BY this.topic_id ORDER BY this.n_mentioning DESC, this.week_start) = 1
       AS is_peak
FROM shares this
LEFT JOIN shares previous ON previous.topic_id = this.topic_id AND previous.week_start = this.week_start - 7"""

TOPIC_SECTION_MIX = f"""
WITH {_MATCHES},
sections AS (
    SELECT topic_id, section, count(score) AS n_matching, count(*) AS n_articles
    FROM tracked_topics JOIN stored ON {IN_TOPIC_DATE_RANGE} LEFT JOIN matches USING (topic_id, id) GROUP BY ALL)
SELECT topic_id, section, n_matching, n_matching / sum(n_matching) OVER topic AS share,
       share / (n_articles / sum(n_articles) OVER topic) AS lift
FROM sections WINDOW topic AS (PARTITION BY topic_id) QUALIFY n_matching > 0"""

TOPIC_COHERENCE = f"""
WITH {_INDEXED}, {TOPIC_WORDS},
in_period AS MATERIALIZED (
    SELECT topic_id, id FROM tracked_topics JOIN stored ON published_date >= start_date AND published_date < end_date
    WHERE body_text IS NOT NULL),
held AS MATERIALIZED (
    SELECT topic_id, term, id, count(*) OVER (PARTITION BY topic_id, term) AS holders
    FROM topic_words JOIN postings USING (term) WHERE published_date >= start_date AND published_date < end_date),
seen AS MATERIALIZED (
    SELECT topic_id, x.term AS x_term, y.term AS y_term, x.holders AS a, y.holders AS b, count(*) AS c
    FROM held x JOIN held y USING (topic_id, id) GROUP BY ALL),
pairs AS (
    SELECT topic_id, x.term AS x_term, y.term AS y_term
    FROM topic_words x JOIN topic_words y USING (topic_id) WHERE x.term < y.term),
sizes AS (
    SELECT topic_id, (SELECT count(*) FROM in_period WHERE topic_id = topic.topic_id) AS n,
           (SELECT count(*) FROM topic_words WHERE topic_id = topic.topic_id)::INT AS n_words
    FROM tracked_topics topic)
SELECT topic_id, n AS n_articles, n_words, count(c)::INT AS n_pairs_seen,
       avg(CASE WHEN c IS NULL THEN -1 WHEN c = n THEN 1 ELSE ln((c * n) / (a * b)) / ln(n / c) END)
           FILTER (n > 0 AND n_words > 1) AS coherence
FROM sizes LEFT JOIN pairs USING (topic_id) LEFT JOIN seen USING (topic_id, x_term, y_term)
GROUP BY topic_id, n, n_words"""

TOPIC_OVERLAP = f"""
WITH {_MATCHES},
sized AS (SELECT topic_id, id, count(*) OVER (PARTITION BY topic_id) AS n FROM matches)
SELECT a.topic_id AS topic_a, b.topic_id AS topic_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b USING (id) WHERE a.topic_id < b.topic_id GROUP BY a.topic_id, b.topic_id, a.n, b.n"""

TOPIC_SUCCESSORS = f"""
WITH {_MATCHES},
rarity AS (
    SELECT term, ln(((SELECT count(body_text) FROM stored WHERE {IS_DATED}) + 1) / (count(*) + 1)) AS idf
    FROM postings WHERE {IS_DATED} AND term NOT IN {ENGLISH_STOP_WORDS} GROUP BY term),
profiles AS (
    SELECT topic_id, term, count(*) * idf AS weight
    FROM matches JOIN postings USING (id) JOIN rarity USING (term) WHERE idf > 0 GROUP BY topic_id, term, idf),
units AS (
    SELECT topic_id, start_date, end_date, term,
           weight / sqrt(sum(weight * weight) OVER (PARTITION BY topic_id)) AS unit
    FROM profiles JOIN tracked_topics USING (topic_id)),
cosines AS (
    SELECT a.topic_id, b.topic_id AS successor_id, sum(a.unit * b.unit) AS similarity
    FROM units a JOIN units b ON a.term = b.term AND a.end_date = b.start_date AND a.topic_id <> b.topic_id
    GROUP BY ALL)
SELECT topic_id, successor_id, similarity
FROM tracked_topics
LEFT JOIN ({top_n_per_group("FROM cosines", "topic_id", "round(similarity, 6) DESC, successor_id", "place", 1)}) USING (topic_id)"""
