import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from broadsheet.plans import ingest
from broadsheet.runtime import create_local_df, tuned
from broadsheet.schemas import ARTICLE_COLUMNS, ARTICLE_SCHEMA
from broadsheet.sources.article_csv import read_article_csv, write_article_csv
from broadsheet.sources.feed import parse_records, read_feed_by_line
from broadsheet.sources.tables import Tables
from tests import brute_force
from tests.helpers import QUERIES, assert_same_rows, make_articles, records, values
from tests.odd_tables import EDGE_CASE_TEXTS


def read_csv_files(folder: Path) -> list[list[list[str]]]:
    files = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            files.append(list(csv.reader(csv_file)))
    return files


def make_feed_line(id_: str, raw_date: str = "2018-05-01", body: str = "body") -> str:
    return f"1,api,{body},{id_},false,p,P,s,News,article,{raw_date},Title,url,teaser\n"


@pytest.fixture
def source(tmp_path) -> str:
    lines = [
        make_feed_line(f"id{n % 7}-{n}", f"2018-05-{n % 28 + 1:02}") for n in range(200)
    ]
    (tmp_path / "feed.csv").write_text("any,header,will,do\n" + "".join(lines))
    return str(tmp_path / "feed.csv")


def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path):
    articles = create_local_df(
        spark,
        [(text, None, text, text, text, text) for text in EDGE_CASE_TEXTS],
        ARTICLE_SCHEMA,
    )
    write_article_csv(articles, str(tmp_path / "out"))
    assert_same_rows(read_article_csv(spark, str(tmp_path / "out")), articles)
    [[_, *rows]] = read_csv_files(tmp_path / "out")
    assert sorted(row[3] for row in rows) == sorted(
        text or "" for text in EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("single_file", [True, False])
def test_output_files_have_headers_and_are_globally_sorted(
    spark, source, tmp_path, single_file
):
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ingest.extract(spark, source, str(tmp_path / "out"), single_file=single_file)
    files = read_csv_files(tmp_path / "out")
    assert (len(files) == 1) == single_file
    assert all(rows[0] == list(ARTICLE_COLUMNS) for rows in files)
    data_rows = [row for rows in files for row in rows[1:]]
    assert len(data_rows) == 200
    assert data_rows == sorted(sorted(data_rows), key=lambda row: row[1], reverse=True)


def test_duplicate_articles_do_not_skew_output_files(spark, tmp_path):
    duplicates = make_articles(spark, [("live", "2018-05-01", "same")] * 400)
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_article_csv(
            duplicates.repartition(8), str(tmp_path / "out"), single_file=False
        )
    row_counts = [len(rows) - 1 for rows in read_csv_files(tmp_path / "out")]
    assert sum(row_counts) == 400 and max(row_counts) <= 200


def test_extract_overwrites_previous_output(spark, source, tmp_path):
    ingest.extract(spark, source, str(tmp_path / "out"))
    ingest.extract(spark, source, str(tmp_path / "out"), "2018-06-01", "2018-05-01")
    assert read_article_csv(spark, str(tmp_path / "out")).count() == 0


def test_failed_extract_raises_and_preserves_destination(spark, source, tmp_path):
    destination = str(tmp_path / "out")
    ingest.extract(spark, source, destination)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.extract(spark, str(tmp_path / "absent.csv"), destination)
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        ingest.extract(spark, source, destination, "01/05/2018")
    with pytest.raises(ValueError, match="overlaps the source"):
        ingest.extract(spark, source, str(tmp_path))
    assert read_article_csv(spark, destination).count() == 200


def test_load_requires_all_article_columns(spark, tmp_path):
    make_articles(spark, [("a", "2018-05-01", "x")]).drop("url").write.csv(
        str(tmp_path / "batch"), header=True
    )
    with pytest.raises(ValueError, match="missing columns: url"):
        ingest.load(spark, str(tmp_path / "batch"), str(tmp_path / "news"))


def test_bodies_are_truncated_unless_limit_is_disabled(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "header\n" + make_feed_line("long", body="x" * 40_000)
    )
    for options, length in [({}, 32_766), ({"max_body_chars": None}, 40_000)]:
        ingest.extract(
            spark, str(tmp_path / "feed.csv"), str(tmp_path / "out"), **options
        )
        assert values(
            read_article_csv(spark, str(tmp_path / "out")).select(F.length("body_text"))
        ) == [length]


def test_quarantine_splits_all_records_into_valid_and_invalid(spark, odd_dir, tmp_path):
    raw_df = Tables(spark, odd_dir).read("feed_records")
    valid_df, invalid_df = ingest.quarantine(raw_df, str(tmp_path))
    assert values(valid_df) and values(invalid_df)
    assert sorted(values(valid_df) + values(invalid_df)) == sorted(
        values(raw_df.filter("record_no > 1"))
    )


def test_line_reader_partitions_file_and_flags_record_fragments(
    spark, source, tmp_path
):
    with open(source, "a") as feed:
        feed.write(
            make_feed_line("quoted", body='"say ""hi"", ok"')
            + make_feed_line("broken", body='"two\nlines"')
        )
    with tuned(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_feed_by_line(spark, source)
        assert lines.rdd.getNumPartitions() > 4
        assert values(lines.filter("id = 'quoted'").select("body_text")) == [
            'say "hi", ok'
        ]
        assert sorted(values(lines.select("is_fragment"))) == [False] * 201 + [True] * 2
        ingest.extract(spark, source, str(tmp_path / "out"))
    extracted = read_article_csv(spark, str(tmp_path / "out"))
    assert (
        extracted.count(),
        values(extracted.filter("id = 'broken'").select("body_text")),
    ) == (202, ["two\nlines"])


def test_line_scan_keeps_nonblank_lines_and_matches_parser_on_single_line_records(
    spark, site_dir
):
    scanned = QUERIES["scan_feed_by_line"](spark, site_dir)
    texts = [
        row["csv_text"]
        for row in brute_force.table(site_dir, "feed_records")
        if row["record_no"] > 1
    ]
    assert len(records(scanned)) == sum(
        bool(line.strip()) for text in texts for line in text.encode().splitlines()
    )
    single_line_records = (
        Tables(spark, site_dir)
        .read("feed_records")
        .filter(~col("csv_text").rlike("[\r\n]"))
    )
    assert (
        parse_records(single_line_records)
        .drop("record_id")
        .exceptAll(scanned.drop("is_fragment"))
        .isEmpty()
    )
