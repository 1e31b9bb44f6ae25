"""DuckDB SQL for the only deterministic topic model."""

from broadsheet.queries.shared_sql import IN_2018, corpus, top_n_per_group

REPEATABLE_TOPIC_FIT = f"""
WITH RECURSIVE {corpus(IN_2018)},
numbered AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS doc_no FROM docs),
entries AS (SELECT doc_no, term_id, tfidf, unnest(range(1, 6))::INT AS topic FROM weights JOIN numbered USING (id)),
splits(iteration, doc_no, term_id, topic, tfidf, part) AS (
    SELECT 0, doc_no, term_id, topic, tfidf, if(topic = doc_no % 5 + 1, tfidf, 0) FROM entries
    UNION ALL
    SELECT iteration + 1, doc_no, term_id, topic, tfidf, tfidf * claim / sum(claim) OVER (PARTITION BY doc_no, term_id)
    FROM (SELECT *,
                 (sum(part) OVER (PARTITION BY topic, doc_no) + 10)
                 * (sum(part) OVER (PARTITION BY topic, term_id) + 0.1)
                 / (sum(part) OVER (PARTITION BY topic) + 0.1 * (SELECT count(*) FROM vocabulary)) AS claim
          FROM splits WHERE iteration < 20)),
topics AS (
    SELECT topic, term, sum(part) / sum(sum(part)) OVER (PARTITION BY topic) AS weight
    FROM splits JOIN vocabulary USING (term_id) WHERE iteration = 20 AND part > 0 GROUP BY topic, term)
SELECT topic, word_rank, term, weight
FROM ({top_n_per_group("FROM topics", "topic", "round(weight, 9) DESC, term", "word_rank", 7)})"""
