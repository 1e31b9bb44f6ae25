"""Corrupt feed files lose only their malformed lines. The corrupt CSV data in these tests is synthetic."""

import csv
import random
import re
from datetime import date
from pathlib import Path

import pytest

from broadsheet.plans import ingest
from broadsheet.runtime import tuned
from broadsheet.schemas import ARTICLE_COLUMNS
from broadsheet.sources.article_csv import read_article_csv
from broadsheet.sources.collection import Collection
from broadsheet.sources.feed import parse_records, read_feed, stream_feed
from broadsheet.sources.records import read_records, stream_records
from broadsheet.sources.tables import Tables
from broadsheet.streaming.articles import quarantine_stream
from broadsheet.streaming.runner import append_to_parquet
from tests import brute_force
from tests.helpers import QUERIES, assert_same_rows, group_rows, values
from tests.test_extract import make_feed_line


def build_feed_file_contents(data_dir: str, line_end: str = "\n") -> dict[str, str]:
    rows = sorted(
        brute_force.table(data_dir, "feed_records"),
        key=lambda row: (row["record_no"], row["record_id"]),
    )
    rows_by_file = group_rows(rows, "file_name")
    return {
        name: "".join(row["csv_text"] + line_end for row in file_rows)
        for name, file_rows in rows_by_file.items()
    }


def write_files(directory: Path, contents) -> str:
    directory.mkdir()
    for index, content in enumerate(contents):
        (directory / str(index)).write_bytes(content.encode())
    return str(directory)


def collect_numbered_records(records_df) -> list[tuple]:
    return sorted((int(Path(row.file).name), *row[1:]) for row in records_df.collect())


def drain_stream(stream_df, output_dir: Path):
    append_to_parquet(stream_df, str(output_dir), None).awaitTermination()
    return stream_df.sparkSession.read.parquet(str(output_dir))


def parse_2018_article(record: str) -> tuple | None:
    csv.field_size_limit(len(record) + 1_000_000)
    fields = [field or None for field in next(csv.reader([record]))] + [None] * 14
    body, title = (
        re.sub("[^a-zA-Z0-9 \n]", "", field or "") for field in (fields[2], fields[11])
    )
    try:
        published_date = date.fromisoformat(
            re.match(r"2018-\d\d-\d\d(?=\Z|[T ])", fields[10])[0]
        )
    except (TypeError, ValueError):
        return None
    article = (
        fields[3],
        published_date,
        title if fields[11] else "N/A",
        body.strip()[:32766],
        fields[12],
        fields[8],
    )
    return article if fields[3] and body.strip() else None


def test_quote_and_line_ending_parsing_is_independent_of_split_size(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        '"',
        '"',
        '","',
        '""',
        ",",
        "a",
        "é",
        "\n",
        "\n",
        "\n",
        "\n",
        "\r\n",
        "\r",
    ]
    contents = [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(25)
    ]
    contents += [
        "",
        "header",
        '"\n"\n"\n"\n"\n"\n',
        'h\n"long\n' + "plain\n" * 30 + 'end"\nlast',
    ]
    feed_dir = write_files(tmp_path / "feed", contents)
    expected = sorted(
        (n, *record[:3])
        for n, text in enumerate(contents)
        for record in brute_force.csv_records(text)
    )
    for split_bytes in ("1m", "23"):
        with tuned(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            assert collect_numbered_records(read_records(spark, feed_dir)) == expected
    streamed_df = drain_stream(stream_records(spark, feed_dir), tmp_path / "streamed")
    assert collect_numbered_records(streamed_df) == sorted(
        (row[0], row[3]) for row in expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_batch_and_streaming_reads_match_parsed_records(
    spark, site_dir, tmp_path, line_end
):
    feed_dir = write_files(
        tmp_path / "feed", build_feed_file_contents(site_dir, line_end).values()
    )
    expected_df = parse_records(Tables(spark, site_dir).read("feed_records")).drop(
        "record_id"
    )
    assert_same_rows(read_feed(spark, feed_dir), expected_df)
    assert_same_rows(
        drain_stream(stream_feed(spark, feed_dir), tmp_path / "streamed"), expected_df
    )


def test_unclosed_quote_quarantines_only_the_malformed_line(spark, tmp_path):
    lines = [make_feed_line(f"id{n}") for n in range(1001)]
    malformed_line = make_feed_line("broken", body='"never closed')
    feed_dir = write_files(
        tmp_path / "feed", ["".join(["header\n", lines[0], malformed_line, *lines[1:]])]
    )
    extract_dir, collection_dir, quarantine_dir, stream_dir = (
        str(tmp_path / name) for name in ("extract", "news", "bad", "streamed")
    )
    assert ingest.extract(spark, feed_dir, extract_dir, quarantine=quarantine_dir) == 1
    assert read_article_csv(spark, extract_dir).count() == 1001
    for _ in range(2):
        outcome_counts_df = (
            ingest.load_feed(spark, feed_dir, collection_dir, quarantine_dir)
            .groupBy("outcome")
            .count()
        )
        assert dict(outcome_counts_df.collect()) == {"stored": 1001, "bad_quote": 1}
    assert Collection(spark, collection_dir).store.version == 1
    assert [
        row[1:] for row in ingest.read_bad_lines(spark, quarantine_dir).collect()
    ] == [(3, malformed_line.strip())]
    quarantine_stream(stream_records(spark, feed_dir), stream_dir).awaitTermination()
    assert values(spark.read.parquet(stream_dir).select("csv_text")) == [
        malformed_line.strip()
    ]


def test_load_feed_files_reports_an_outcome_for_every_record(spark, data_dir):
    expected, versions_by_id = [], {}
    for name, content in sorted(build_feed_file_contents(data_dir).items()):
        for line_no, n_lines, text, is_well_formed in brute_force.csv_records(content):
            article = parse_2018_article(text) if is_well_formed else None
            outcome = (
                "superseded"
                if article
                else "dropped" if is_well_formed else "bad_quote"
            )
            location = {"file_name": name, "line_no": line_no, "n_lines": n_lines}
            expected.append(
                {**location, "outcome": outcome, **dict.fromkeys(ARTICLE_COLUMNS)}
            )
            if article:
                versions_by_id.setdefault(article[0], []).append(
                    (article, expected[-1])
                )
    for versions in versions_by_id.values():
        article, row = max(
            versions,
            key=lambda version: [(value is not None, value) for value in version[0]],
        )
        row.update(zip(ARTICLE_COLUMNS, article, strict=True), outcome="stored")
    assert_same_rows(QUERIES["load_feed_files"](spark, data_dir), expected)
