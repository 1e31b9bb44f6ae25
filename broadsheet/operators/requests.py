"""Validate queued extract and trend requests. Invalid requests get an error status and do not block the others."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, least, lit, when

from broadsheet.functions.dates import exact_day
from broadsheet.operators.articles import feed_articles
from broadsheet.operators.joins import join_day_ranges
from broadsheet.options import DEFAULT_PERIODS, DEFAULT_SIZES


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Return each request's mode and validation status, plus its options with defaults applied if it is ``ok``."""

    def resolve_date_bound(side: str) -> Column:
        defaults = [
            when(col("run_mode") == mode, getattr(period, side).isoformat())
            for mode, period in DEFAULT_PERIODS.items()
        ]
        return exact_day(coalesce(f"{side}_text", *defaults))

    sizes = {
        name: coalesce(name, lit(default))
        for name, default in asdict(DEFAULT_SIZES).items()
    }
    options = {
        "start_date": resolve_date_bound("start"),
        "end_date": resolve_date_bound("end"),
        **sizes,
    }
    status = (
        when(
            col("run_mode").isNull() | ~col("run_mode").isin(*DEFAULT_PERIODS),
            "bad_mode",
        )
        .when(col("start_date").isNull() | col("end_date").isNull(), "bad_date")
        .when(least(*sizes) < 1, "bad_size")
        .otherwise("ok")
    )
    validated = requests.withColumns(options).withColumn("status", status)
    valid_options = [
        when(col("status") == "ok", col(name)).alias(name) for name in options
    ]
    return validated.select("request_id", "run_mode", "status", *valid_options)


def count_request_rows(
    requests: DataFrame, articles: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the resolved requests with the number of rows each would process, summed from daily counts."""
    resolved = resolve_requests(requests)
    inputs = articles.select(
        lit("trend").alias("run_mode"), "published_date"
    ).unionByName(
        feed_articles(feed).select(lit("extract").alias("run_mode"), "published_date")
    )
    ranges = resolved.select(
        "request_id",
        "run_mode",
        col("start_date").alias("first_day"),
        date_sub("end_date", 1).alias("last_day"),
    )
    daily_counts = inputs.groupBy("run_mode", "published_date").count()
    totals = (
        join_day_ranges(daily_counts, ranges, ["run_mode"])
        .groupBy("request_id")
        .agg(F.sum("count").alias("n_in_range"))
    )
    n_in_range = when(col("status") == "ok", coalesce("n_in_range", lit(0)))
    return (
        resolved.join(totals, "request_id", "left")
        .withColumn("n_in_range", n_in_range)
        .drop("run_mode")
    )
