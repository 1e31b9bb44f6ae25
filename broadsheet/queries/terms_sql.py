"""DuckDB SQL for the term queries."""

from broadsheet.queries.shared_sql import (
    DELIVERIES,
    ENGLISH_STOP_WORDS,
    IN_2018,
    IS_DATED,
    MERGED,
    MONTH,
    STORED,
    corpus,
    term_counts,
    tokens,
    top_n_per_group,
    vocabulary,
)

TOKENIZE_ARTICLES = f"""
WITH {STORED},
split AS (
    SELECT id, {tokens()} AS words, ARRAY{ENGLISH_STOP_WORDS} AS stop_list FROM stored WHERE {IS_DATED})
SELECT id, words, [word FOR word IN words IF NOT list_contains(stop_list, word)] AS filtered_words FROM split"""

TOKEN_AUDIT = rf"""
SELECT {MONTH} AS month_start, count(*) AS n_articles, count(*) - count(words) AS n_null_lists,
       count(*) FILTER (len(filtered_words) = 0) AS n_without_terms,
       coalesce(sum(len(words)), 0)::BIGINT AS n_tokens, coalesce(sum(len(filtered_words)), 0)::BIGINT AS n_terms,
       coalesce(sum(len(regexp_split_to_array(regexp_replace(body_text, '[ \t-\r]+$', ''), '[ \t-\r]')) - len(words))
                FILTER (len(words) > 0), 0)::BIGINT AS n_empty_tokens
FROM ({TOKENIZE_ARTICLES}) JOIN articles USING (id) GROUP BY ALL"""

BUILD_VOCABULARY = f"WITH {corpus()} SELECT * FROM vocabulary"

TFIDF_WEIGHTS = (
    f"WITH {corpus(IN_2018)} SELECT id, term, tf AS term_count, tfidf FROM weights"
)

TRAINING_CORPUS = f"""
WITH {corpus()}
SELECT row_number() OVER (ORDER BY id) - 1 AS doc_no, id,
       coalesce(list(term_id ORDER BY term_id) FILTER (tf > 0), []) AS term_ids,
       coalesce(list(tf ORDER BY term_id) FILTER (tf > 0), []) AS term_counts,
       coalesce(sum(tfidf), 0) AS weight_sum
FROM docs LEFT JOIN weights USING (id) GROUP BY id"""

FEATURIZE_LOADED_ARTICLES = f"""
WITH {corpus()}, {DELIVERIES}
SELECT row_id, term, tf AS term_count, tf * idf AS tfidf,
       sum(if(idf IS NULL, tf, 0)) OVER (PARTITION BY row_id)::INT AS n_unknown
FROM ({term_counts("deliveries", "row_id")}) LEFT JOIN vocabulary USING (term) QUALIFY idf IS NOT NULL"""

REFRESH_VOCABULARY = f"""
WITH {MERGED},
old_counts AS (FROM ({term_counts("stored")}) WHERE {IS_DATED}),
new_counts AS (FROM ({term_counts("merged")}) WHERE {IS_DATED}),
compared AS (
    SELECT term, coalesce(old_n, 0) AS old_doc_freq, coalesce(new_n, 0) AS new_doc_freq,
           term IN (SELECT term FROM ({vocabulary("old_counts", "stored")})) AS was_in,
           term IN (SELECT term FROM ({vocabulary("new_counts", "merged")})) AS is_in
    FROM (SELECT term, count(*) AS old_n FROM old_counts GROUP BY term)
    FULL JOIN (SELECT term, count(*) AS new_n FROM new_counts GROUP BY term) USING (term))
SELECT term, CASE WHEN NOT was_in THEN 'entered' WHEN NOT is_in THEN 'left' ELSE 'changed' END AS status,
       old_doc_freq, new_doc_freq
FROM compared WHERE was_in <> is_in OR (is_in AND old_doc_freq <> new_doc_freq)"""

_KEYWORDS = top_n_per_group(
    "FROM weights WHERE tfidf > 0", "id", "round(tfidf, 6) DESC, term", "word_rank", 7
)

ARTICLE_KEYWORDS = (
    f"WITH {corpus()} SELECT id, word_rank, term, tfidf FROM ({_KEYWORDS})"
)

STOP_WORD_CANDIDATES = f"""
WITH {corpus()},
shares AS (
    SELECT term, count(*) AS doc_freq, count(*) / (SELECT count(*) FROM docs) AS doc_share FROM counts GROUP BY term)
FROM (SELECT term,
             CASE WHEN term IN (SELECT replace(lower(word), '''', '') FROM stop_words WHERE list_name = 'english')
                  THEN 'contraction' WHEN doc_freq >= 2 AND doc_share >= 0.2 THEN 'common' END AS reason,
             doc_freq, doc_share,
             term IN (SELECT lower(word) FROM stop_words WHERE list_name = 'house') AS in_house_list
      FROM shares)
WHERE reason IS NOT NULL"""

_MONTHLY = f"""{corpus()},
months AS (SELECT {MONTH} AS month_start, count(*) AS m FROM docs GROUP BY ALL),
monthly AS (
    SELECT {MONTH} AS month_start, term, sum(tf) AS term_count, count(*) AS doc_freq FROM counts GROUP BY ALL)"""

MONTHLY_TOP_TERMS = f"""
WITH {_MONTHLY},
chosen AS ({top_n_per_group("FROM monthly WHERE doc_freq >= 2", "month_start", "term_count DESC, term", "place", 262144)}),
shares AS (
    SELECT month_start, term, term_count * ln((m + 1) / (doc_freq + 1)) AS mass,
           mass / sum(mass) OVER (PARTITION BY month_start) AS weight
    FROM chosen JOIN months USING (month_start) WHERE doc_freq < m)
SELECT month_start, word_rank, term, weight
FROM ({top_n_per_group("FROM shares", "month_start", "round(weight, 9) DESC, term", "word_rank", 7)})"""

SECTION_TOP_TERMS = f"""
WITH {corpus(stop_list="(SELECT lower(word) FROM stop_words)")},
sums AS (
    SELECT section, term, sum(tfidf) AS tfidf_sum, count(*) AS n_articles FROM weights WHERE tfidf > 0 GROUP BY ALL)
SELECT section, word_rank, term, tfidf_sum, n_articles
FROM ({top_n_per_group("FROM sums", "section", "round(tfidf_sum, 6) DESC, term", "word_rank", 7)})"""

RISING_TERMS = f"""
WITH {_MONTHLY},
compared AS (
    SELECT this.month_start, this.term, this.doc_freq, coalesce(previous.doc_freq, 0) AS previous_doc_freq,
           ((this.doc_freq + 1) * (previous_month.m + 1)) / ((previous_doc_freq + 1) * (this_month.m + 1)) AS growth
    FROM monthly this
    JOIN months this_month USING (month_start)
    JOIN months previous_month ON previous_month.month_start = this.month_start - INTERVAL 1 MONTH
    LEFT JOIN monthly previous ON previous.month_start = previous_month.month_start AND previous.term = this.term)
SELECT month_start, word_rank, term, doc_freq, previous_doc_freq, growth
FROM ({top_n_per_group("FROM compared WHERE doc_freq >= 2 AND growth > 1", "month_start", "growth DESC, doc_freq DESC, term",
           "word_rank", 7)})"""

TERM_BURSTS = f"""
WITH {corpus()},
days AS (
    SELECT published_date, count(*) AS n, coalesce(sum(count(*)) OVER (
        ORDER BY published_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS n_before
    FROM docs GROUP BY published_date),
term_days AS (
    SELECT term, published_date, count(*) AS d, coalesce(sum(count(*)) OVER (
        PARTITION BY term
        ORDER BY published_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS d_before
    FROM counts GROUP BY term, published_date),
bursting AS (
    SELECT *, (d * (n_before + 1)) / (n * (d_before + 1)) AS ratio,
           published_date - row_number() OVER (PARTITION BY term ORDER BY published_date)::INT AS run
    FROM term_days JOIN days USING (published_date) WHERE d >= 2 AND ratio >= 3)
SELECT term, min(published_date) AS first_date, max(published_date) AS last_date, sum(d)::BIGINT AS n_articles,
       max(ratio) AS peak_ratio
FROM bursting GROUP BY term, run"""

MONTHLY_KEY_PHRASES = f"""
WITH {STORED},
neighbours AS (
    SELECT id, {MONTH} AS month_start, unnest({tokens()}) AS a, unnest({tokens()}[2:]) AS b
    FROM stored WHERE {IS_DATED}),
pairs AS (
    SELECT month_start, a, b, count(*) AS n, count(DISTINCT id) AS doc_freq FROM neighbours
    WHERE b IS NOT NULL AND a NOT IN {ENGLISH_STOP_WORDS} AND b NOT IN {ENGLISH_STOP_WORDS} GROUP BY ALL),
scored AS (
    SELECT month_start, a || ' ' || b AS phrase, n AS n_occurrences,
           n * ln(n * sum(n) OVER (PARTITION BY month_start)
                  / (sum(n) OVER (PARTITION BY month_start, a) * sum(n) OVER (PARTITION BY month_start, b))) AS score
    FROM pairs QUALIFY doc_freq >= 2)
SELECT month_start, phrase_rank, phrase, n_occurrences, score
FROM ({top_n_per_group("FROM scored", "month_start", "round(score, 6) DESC, phrase", "phrase_rank", 7)})"""

STORY_CHAINS = f"""
WITH RECURSIVE {corpus()},
keywords AS ({_KEYWORDS}),
links AS (
    SELECT a.id AS a, b.id AS b FROM keywords a JOIN keywords b USING (term)
    WHERE a.id <> b.id AND abs(a.published_date - b.published_date) <= 3 GROUP BY ALL HAVING count(*) >= 2),
reached(id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reached JOIN links ON a = id WHERE b > origin),
members AS (SELECT id, min(origin) AS story_id FROM reached GROUP BY id)
SELECT id, story_id, count(*) OVER story AS n_articles, min(published_date) OVER story AS first_date,
       max(published_date) OVER story AS last_date
FROM members JOIN docs USING (id) WINDOW story AS (PARTITION BY story_id)"""
