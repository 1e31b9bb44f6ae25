"""Keywords are ranked in partitions of bounded size. The inline test texts are synthetic."""

from pyspark.sql.functions import col, when

from broadsheet.operators import vocabulary
from broadsheet.operators.vocabulary import tfidf, top_keywords
from broadsheet.queries.terms import article_keywords
from tests.helpers import (
    SQL_STATEMENTS,
    assert_same_rows,
    make_articles,
    get_physical_plan,
    records,
    room_to_sort,
    sql,
    traffic,
)


def test_keywords_are_ranked_without_spilling(spark, site_dir, monkeypatch):
    monkeypatch.setattr(vocabulary, "WEIGHTS_PER_TASK", 4000)
    with room_to_sort(spark, 10_000), traffic(spark) as metrics:
        keywords = records(article_keywords(spark, site_dir))
    assert metrics["spilled"] == 0
    assert_same_rows(keywords, sql(site_dir, SQL_STATEMENTS["article_keywords"]))


def test_repartitioning_preserves_ranking_with_nulls_and_duplicate_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(vocabulary, "WEIGHTS_PER_TASK", 3)
    rows = [
        ("a", "x x y z"),
        ("a", "x x y z"),
        ("a", "w"),
        (None, "y w"),
        (None, "z z"),
        ("b", None),
        ("c", ""),
    ]
    articles_df = make_articles(
        spark, [(id_, "2018-05-01", body) for id_, body in rows]
    ).coalesce(1)
    keywords_df = top_keywords(tfidf(articles_df, [], for_ranking=True), 3)
    assert get_physical_plan(keywords_df).count(
        "Exchange hashpartitioning(id"
    ) == 1 and "REPARTITION" in get_physical_plan(keywords_df)
    assert_same_rows(keywords_df, top_keywords(tfidf(articles_df, []), 3))


def test_skips_repartitioning_when_ids_are_skewed(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "WEIGHTS_PER_TASK", 10)
    skewed_id = when(col("id") % 2 == 0, "same").otherwise(col("id").cast("string"))
    articles_df = spark.range(0, 200, 1, 4).select(
        skewed_id.alias("id"), (col("id") % 9).cast("string").alias("body_text")
    )
    assert "REPARTITION" not in get_physical_plan(
        tfidf(articles_df, [], for_ranking=True)
    )
