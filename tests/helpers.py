"""Test helpers for comparing results, running DuckDB queries and building small inputs."""

from __future__ import annotations

import inspect
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from importlib import import_module

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from broadsheet.runtime import create_local_df
from broadsheet.schemas import ARTICLE_SCHEMA, TOPIC_SCHEMA
from tests.odd_tables import SCHEMAS

_QUERY_MODULES = ("ingest", "terms", "search", "models", "streams", "steps")

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        import_module(f"broadsheet.queries.{module_name}")
        for module_name in _QUERY_MODULES
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
SQL_STATEMENTS: dict[str, str] = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table().to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame) -> list:
    """Collect the first column as a list."""
    return df.toArrow()[0].to_pylist()


def group_rows(rows: Iterable[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(groups)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows and column order match, ignoring row order. Doubles use a relative tolerance of 1e-9."""

    def sort_key(row: dict) -> str:
        return repr(sorted(row.values(), key=lambda value: isinstance(value, float)))

    collected = (
        rows if isinstance(rows, list) else records(rows) for rows in (actual, expected)
    )
    actual, expected = (sorted(rows, key=sort_key) for rows in collected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        approx_floats = {
            name: pytest.approx(value, rel=1e-9)
            for name, value in expected_row.items()
            if isinstance(value, float)
        }
        assert list(actual_row.items()) == list(
            {**expected_row, **approx_floats}.items()
        )
    assert len(actual) == len(expected)


def make_articles(
    spark: SparkSession, rows: Iterable[tuple[str | None, str | None, str | None]]
) -> DataFrame:
    """Build an articles DataFrame from ``(id, day, body)`` tuples."""
    articles = [
        (id_, day and date.fromisoformat(day), f"about {id_}", body, "url", "News")
        for id_, day, body in rows
    ]
    return create_local_df(spark, articles, ARTICLE_SCHEMA)


def make_topics(spark: SparkSession, texts: list[str]) -> DataFrame:
    """Build a topics DataFrame for May 2018, with topic ids starting at 1 and equal word weights."""
    period = (date(2018, 5, 1), date(2018, 6, 1))
    rows = [
        (topic_id, *period, text.split(), [1.0] * len(text.split()))
        for topic_id, text in enumerate(texts, start=1)
    ]
    return create_local_df(spark, rows, TOPIC_SCHEMA)


def evaluate(
    spark: SparkSession, function: Callable, inputs: list, data_type: str = "string"
) -> list:
    """Apply a column function to each input and collect the results."""
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return values(df.select(function(df["value"])))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of stage metrics, populated when the ``with`` block exits.

    It records ``shuffled_rows`` and the bytes ``fetched`` from tasks, ``shuffled`` and ``spilled`` to disk.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                fetched=stage.resultSize(), shuffled=stage.shuffleWriteBytes()
            )
            metrics.update(
                shuffled_rows=stage.shuffleWriteRecords(),
                spilled=stage.diskBytesSpilled(),
            )


@contextmanager
def room_to_sort(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Simulate memory pressure by temporarily forcing tasks that sort more than ``n_rows`` rows to spill."""
    conf = spark.sparkContext._jsc.sc().env().conf()
    key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(key, str(n_rows))
    try:
        yield
    finally:
        conf.remove(key)
