"""Run the jobs from a shell or from ``spark-submit``. A job that fails exits with a non-zero status."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.cleaning import MAX_BODY_CHARS
from broadsheet.operators.retrieval import search_keywords
from broadsheet.operators.vocabulary import MAX_TERMS
from broadsheet.options import (
    DEFAULT_PERIODS,
    DEFAULT_SIZES,
    EXTRACT_PERIOD,
    Period,
    parse_day,
    require_positive_int,
)
from broadsheet.plans import ingest
from broadsheet.plans.run import run
from broadsheet.plans.trends import FIT_METHODS
from broadsheet.plans.views import StoredIndex
from broadsheet.runtime import build_session, create_local_df
from broadsheet.schemas import DISPLAY_COLUMNS, SEARCH_REQUEST_SCHEMA
from broadsheet.sources.collection import Collection, read_collection
from broadsheet.sources.feed import read_feed
from broadsheet.sources.stop_words import english_stop_words
from broadsheet.topics.em import DEFAULT_SEED


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("broadsheet").setLevel(logging.INFO)
    options.pop("command")(build_session(), **options)


def _extract(spark: SparkSession, **options) -> None:
    """Clean a period of the raw CSV feed and write its articles as CSV, newest first."""
    run(spark, "extract", **options)


def _load(spark: SparkSession, source: str, collection: str) -> None:
    """Upsert extracted CSV into a collection."""
    ingest.load(spark, source, collection)


def _ingest(spark: SparkSession, **options) -> None:
    """Load a period of the raw feed straight into a collection, and count what became of its records."""
    _print_rows(
        ingest.load_feed(spark, **options).groupBy("outcome").count().orderBy("outcome")
    )


def _trend(spark: SparkSession, extra_stop_words: list[str], **options) -> None:
    """Print the main topics of a period with the articles that best represent each."""
    report = run(
        spark,
        "trend",
        stop_words=english_stop_words() | set(extra_stop_words),
        **options,
    )
    print(f"{report.n_fitted} articles, trained in {report.training_seconds:.2f} s")
    rows = report.rows.orderBy("topic", "hit_rank").toLocalIterator()
    for (topic, keywords, weights), hits in groupby(
        rows, lambda row: (row.topic, row.keywords, row.weights)
    ):
        weighted = (
            f"{word} {weight}"
            for word, weight in zip(
                keywords.split(" "), weights.split(" "), strict=True
            )
        )
        print(f"\nTopic {topic}: {', '.join(weighted)}")
        for hit in hits:
            print(" ", _format_line(hit[name] for name in DISPLAY_COLUMNS))


def _backfill(
    spark: SparkSession, source: str, collection: str, years: list[int]
) -> None:
    """Load an archive year by year, skipping the years that are already loaded."""
    months = ingest.backfill(
        read_feed(spark, source), collection, [Period.year(year) for year in years]
    )
    _print_rows(months.orderBy("month_start"))


def _export(spark: SparkSession, **options) -> None:
    """Write a whole collection as CSV, newest first."""
    ingest.export(spark, **options)


def _index(spark: SparkSession, collection: str, index: str) -> None:
    """Build a collection's search index, or bring it up to date."""
    StoredIndex(spark, index).refresh_from(collection)


def _compact(spark: SparkSession, collection: str) -> None:
    """Fold a collection's recent loads into its monthly files."""
    Collection(spark, collection).compact()


def _search(spark: SparkSession, collection: str, index: str | None, **request) -> None:
    """Print the articles that best match some words."""
    row = (
        1,
        " ".join(request["words"]),
        request["start"],
        request["end"],
        request["n_articles"],
    )
    open_index = (
        StoredIndex.current_for(spark, index, collection).open if index else None
    )
    requests = create_local_df(spark, [row], SEARCH_REQUEST_SCHEMA)
    hits = search_keywords(read_collection(spark, collection), requests, open_index)
    _print_rows(hits.orderBy("hit_rank").select("score", *DISPLAY_COLUMNS))


def _print_rows(rows: DataFrame) -> None:
    print(_format_line(rows.columns))
    for row in rows.toLocalIterator():
        print(_format_line(row))


def _format_line(values: Iterable) -> str:
    """Values side by side on one line, even if a headline holds a line break."""
    return " | ".join(
        f"{value:.4f}" if isinstance(value, float) else " ".join(str(value).split())
        for value in values
    )


def size(text: str) -> int:
    require_positive_int("a size", int(text))
    return int(text)


def cap(text: str) -> int | None:
    return None if text == "none" else size(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="broadsheet", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="mode")

    def command(job: Callable, *paths: str) -> argparse.ArgumentParser:
        name = job.__name__.removeprefix("_")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(command=job)
        for path in paths:
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        if period := {**DEFAULT_PERIODS, "ingest": EXTRACT_PERIOD}.get(name):
            options.add_argument(
                "--start",
                type=parse_day,
                default=period.start,
                help="first day (%(default)s)",
            )
            options.add_argument(
                "--end",
                type=parse_day,
                default=period.end,
                help="day after the last (%(default)s)",
            )
        return options

    extract = command(_extract, "source", "destination")
    extract.add_argument(
        "--many-files",
        dest="single_file",
        action="store_false",
        help="write in parallel",
    )
    extract.add_argument(
        "--quarantine", metavar="PATH", help="keep the badly quoted lines here"
    )
    for options in (extract, command(_ingest, "source", "collection", "quarantine")):
        options.add_argument(
            "--max-body-chars",
            type=cap,
            default=MAX_BODY_CHARS,
            help="or 'none' (%(default)s)",
        )
    command(_load, "source", "collection")
    command(_backfill, "source", "collection").add_argument(
        "--years", type=int, nargs="+", required=True
    )
    command(_export, "collection", "destination").add_argument(
        "--one-file", dest="single_file", action="store_true"
    )
    command(_compact, "collection")
    command(_index, "collection", "index")

    trend = command(_trend, "collection")
    search = command(_search, "collection")
    trend.add_argument(
        "--topics", dest="n_topics", type=size, default=DEFAULT_SIZES.n_topics
    )
    trend.add_argument(
        "--words", dest="n_words", type=size, default=DEFAULT_SIZES.n_words
    )
    trend.add_argument("--method", choices=FIT_METHODS, default="em")
    trend.add_argument("--seed", type=int, default=DEFAULT_SEED)
    trend.add_argument(
        "--max-terms",
        type=cap,
        default=MAX_TERMS,
        help="vocabulary size, or 'none' (%(default)s)",
    )
    trend.add_argument(
        "--keep-empty",
        action="store_true",
        help="let repeated white space yield an empty term",
    )
    trend.add_argument("--extra-stop-words", nargs="+", default=[], metavar="WORD")
    trend.add_argument(
        "--save-to", metavar="PATH", help="also save the ranged topics here"
    )
    search.add_argument("words", nargs="+")
    search.add_argument("--start", type=parse_day, help="first day")
    search.add_argument("--end", type=parse_day, help="last day")
    for options in (trend, search):
        options.add_argument(
            "--articles", dest="n_articles", type=size, default=DEFAULT_SIZES.n_articles
        )
        options.add_argument(
            "--index",
            metavar="PATH",
            help="a stored index to use instead of reading every body",
        )
    return parser
