from collections import Counter

from pyspark.sql.functions import create_map, lit

from broadsheet.llm.repeats import (
    DUPLICATES_PER_TASK,
    find_duplicate_keys,
    spread_crowds,
    spread_repeats,
)
from tests.llm import corpus

SCHEMA = "key bigint, note string"
BASE_ROWS = [
    (1, "single"),
    (2, "twin"),
    (2, "twin"),
    (3, "one"),
    (3, "other"),
    (3, None),
]
ROWS = [
    *BASE_ROWS,
    *[(4, "crowd"), (4, "same crowd"), (5, None), (5, None)] * DUPLICATES_PER_TASK,
]


def count_result_rows(salt_fn, df):
    return Counter(
        map(tuple, salt_fn(df, find_duplicate_keys(df)).select("key", "note").collect())
    )


def test_salted_keys_are_unique_and_independent_of_partitioning_and_plan(
    spark, request
):
    df = corpus.make_df(spark, ROWS, SCHEMA).withColumn(
        "unsortable", create_map(lit("note"), "note")
    )
    salted = count_result_rows(spread_repeats, df)
    assert len({key for key, _ in salted}) == len(ROWS) and (1, "single") in salted
    assert Counter(note for _, note in salted) == Counter(note for _, note in ROWS)
    request.getfixturevalue("nothing_is_small")
    assert count_result_rows(spread_repeats, df.repartition(7)) == salted


def test_salting_hot_keys_leaves_other_duplicates_unchanged(spark):
    salted = count_result_rows(spread_crowds, corpus.make_df(spark, ROWS, SCHEMA))
    assert Counter(BASE_ROWS) <= salted and len(
        {key for key, _ in salted - Counter(BASE_ROWS)}
    ) == len(ROWS) - len(BASE_ROWS)


def test_unique_keys_do_not_trigger_shuffle(spark):
    df = spark.range(10).withColumnRenamed("id", "key")
    assert "Exchange" not in corpus.get_physical_plan(
        spread_repeats(df, find_duplicate_keys(df))
    )
