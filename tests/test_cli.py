import pytest

from broadsheet.cli import main
from broadsheet.sources.article_csv import read_article_csv
from broadsheet.sources.collection import read_collection
from broadsheet.sources.tables import Tables
from broadsheet.sources.topics import read_topics
from tests.helpers import assert_same_rows


def test_pipeline_runs_end_to_end(spark, odd_dir, tmp_path, capsys):
    def run_cli(*arguments: str) -> str:
        main(arguments)
        return capsys.readouterr().out

    feed = Tables(spark, odd_dir).feed_as_csv()
    extract_dir, news_dir, index_dir, topics_dir, export_dir, archive_dir = (
        str(tmp_path / name)
        for name in ("extract", "news", "index", "topics", "export", "archive")
    )
    run_cli("extract", "--source", feed, "--destination", extract_dir)
    run_cli("load", "--source", extract_dir, "--collection", news_dir)
    run_cli("index", "--collection", news_dir, "--index", index_dir)

    trend_args = (
        "trend",
        "--collection",
        news_dir,
        "--topics",
        "2",
        "--words",
        "3",
        "--articles",
        "2",
    )
    report = run_cli(*trend_args, "--save-to", topics_dir).splitlines()
    assert [line[:7] for line in report if line.startswith("Topic")] == [
        "Topic 1",
        "Topic 2",
    ]
    assert run_cli(*trend_args, "--index", index_dir).splitlines()[1:] == report[1:]
    assert read_topics(spark, topics_dir).count() == 2
    assert (
        len(
            run_cli(
                "search",
                "--collection",
                news_dir,
                "--index",
                index_dir,
                "--articles",
                "3",
                "TRADE",
            ).splitlines()
        )
        == 4
    )

    run_cli(
        "export", "--collection", news_dir, "--destination", export_dir, "--one-file"
    )
    run_cli(
        "backfill", "--source", feed, "--collection", archive_dir, "--years", "2018"
    )
    assert_same_rows(
        read_article_csv(spark, export_dir), read_collection(spark, archive_dir)
    )

    ingest_dir = str(tmp_path / "direct")
    ingest_output = run_cli(
        "ingest",
        "--source",
        feed,
        "--collection",
        ingest_dir,
        "--quarantine",
        str(tmp_path / "quarantine"),
    )
    run_cli("compact", "--collection", ingest_dir)
    assert (
        f"stored | {read_collection(spark, ingest_dir).count()}"
        in ingest_output.splitlines()
    )
    assert_same_rows(
        read_collection(spark, ingest_dir), read_collection(spark, archive_dir)
    )


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["crawl"],
        ["trend", "--collection=x", "--start=2018-5-1"],
        ["trend", "--collection=x", "--topics=0"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
