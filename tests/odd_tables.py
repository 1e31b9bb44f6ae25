"""Small test tables of edge-case rows. All text, including the malformed CSV, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from broadsheet.schemas import FEED_COLUMNS

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DAY = pa.date32()
TIME = pa.timestamp("us")
_TEXT_FIELDS = {"title": TEXT, "body_text": TEXT, "url": TEXT, "section": TEXT}
_DATE_RANGE_FIELDS = {"start_date": DAY, "end_date": DAY}
SCHEMAS = {
    "articles": {"id": TEXT, "published_date": TIME, **_TEXT_FIELDS},
    "news_feed": {
        **dict.fromkeys(FEED_COLUMNS, TEXT),
        "row_no": LONG,
        "is_hosted": pa.bool_(),
    },
    "feed_records": {
        "record_id": LONG,
        "file_name": TEXT,
        "record_no": INT,
        "csv_text": TEXT,
    },
    "article_loads": {
        "row_id": LONG,
        "batch_id": LONG,
        "loaded_at": TIME,
        "id": TEXT,
        "published_date": DAY,
        **_TEXT_FIELDS,
    },
    "tracked_topics": {
        "topic_id": LONG,
        **_DATE_RANGE_FIELDS,
        "words": pa.list_(TEXT),
        "weights": pa.list_(pa.float64()),
    },
    "search_requests": {
        "search_id": LONG,
        "query_text": TEXT,
        **_DATE_RANGE_FIELDS,
        "max_rows": INT,
    },
    "run_requests": {
        "request_id": LONG,
        **dict.fromkeys(("run_mode", "start_text", "end_text"), TEXT),
        **dict.fromkeys(("n_topics", "n_words", "n_articles"), INT),
    },
    "stop_words": {"word": TEXT, "list_name": TEXT},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n ",
    "?!",
    '"',
    '""',
    "\\",
    "THE And the",
    "don't dont It's",
    '  say "hi", ok  ',
    'back\\slash \\" \\\\',
    "one\r\ntwo\rthree\nfour\n",
    "\r",
    "tab\tvertical\x0bfeed\x0cend",
    "no\xa0break\x85next\u2028line\x1cseparator",
    "Érvona ÉRVONA Straße Жук ゼル 🙂 ｚ",
    "#hash ${spark.master} %s NULL",
    "nul\x00byte",
    "\ufeffmarked",
    "trade trade trade trade",
]

RAW_DATE_STRINGS = [
    None,
    "",
    "2018-05-01",
    "2018-05-01T23:10:00-05:00",
    "2018-05-01 later",
    "2018-05-01T",
    "2018-05-01\n",
    "2018-05-01x",
    " 2018-05-01",
    "2018-5-1",
    "2018-02-30",
    "2016-02-29",
    "0000-01-01",
    "1500-03-01",
    "01/05/2018",
    "٢٠١٨-٠٥-٠١",
    "2017-12-31T23:59:59Z",
    "2018-12-31T23:59:59Z",
    "2019-01-01T00:00:00Z",
]

SECTIONS = ["Sport", "sport", "Sport ", "", None, "Money, & more"]
_TOPIC_VOCABULARIES = [
    "rugby cup match coach season league try squad",
    "trade union customs vote border tariff deal talks",
    "film actor scene award studio script premiere cast",
]


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def make_feed_row(
    id_: str | None,
    raw_date: str | None,
    title: str | None,
    body: str | None,
    section: str | None,
) -> tuple:
    return (
        1,
        "api",
        body,
        id_,
        False,
        "p",
        "P",
        "s",
        section,
        "article",
        raw_date,
        title,
        title,
        "teaser",
    )


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    articles = _make_articles(rng)
    return {
        "articles": articles,
        "news_feed": _make_news_feed(rng, articles),
        "feed_records": _make_feed_records(),
        "article_loads": _make_article_loads(rng, articles),
        "tracked_topics": _make_tracked_topics(),
        "search_requests": _searches(),
        "run_requests": _make_run_requests(),
        "stop_words": [
            (word, "english") for word in ("the", "AND", "don't", "it's", "the", "of")
        ]
        + [(word, "house") for word in ("News", "dont", "the")],
    }


def _make_random_body(rng: random.Random, topic_index: int) -> str:
    words = _TOPIC_VOCABULARIES[topic_index % 3].split() * 3 + [
        "the",
        "and",
        "news",
        "News",
        "today",
        f"rare{rng.randrange(40)}",
    ]
    return " ".join(rng.choices(words, k=rng.randrange(3, 25)))


def _make_random_date(rng: random.Random) -> date:
    return rng.choice(
        [date(2018, 4, 28), date(2018, 10, 28), date(2018, 11, 26)]
    ) + timedelta(rng.randrange(9))


def _make_articles(rng: random.Random) -> list[tuple]:
    def make_midnight_timestamp() -> datetime:
        return datetime.combine(_make_random_date(rng), datetime.min.time())

    rows = [
        (
            f"a{n}",
            make_midnight_timestamp(),
            f"T{n}",
            _make_random_body(rng, n),
            f"T{n}",
            SECTIONS[n % 6],
        )
        for n in range(70)
    ]
    rows += [
        (
            f"odd{n}{suffix}",
            datetime(2018, 11, 2, 12),
            text,
            text,
            text,
            SECTIONS[n % 6],
        )
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for suffix in ("ｚ", "🙂")
    ]
    rows += [
        (
            f"copy{n}",
            datetime(2018, 11, 30),
            "C",
            "wire report on the trade deal",
            "u",
            "Wire",
        )
        for n in range(60)
    ]
    return rows + [
        (
            "",
            datetime(2018, 12, 31, 23, 59, 59, 999999),
            "last",
            "trade union",
            None,
            None,
        ),
        (" A0", datetime(2019, 1, 1), "first", "trade union", None, None),
        ("undated", None, "none", "trade cup unseen", "u", "Sport"),
        (
            "alone",
            datetime(2016, 2, 29),
            "alone",
            "only article of its month",
            "u",
            "Solo",
        ),
        ("bodiless", datetime(2018, 9, 3), "bodiless", None, "u", "Solo"),
        (
            "long",
            datetime(2018, 11, 3),
            "long",
            "cup final " * 5000 + "whistle",
            "u",
            "Sport",
        ),
    ]


def _make_news_feed(rng: random.Random, articles: list[tuple]) -> list[tuple]:
    rows = [
        make_feed_row(row[0], f"{row[1]:%Y-%m-%d}T08:00:00Z", row[2], row[3], row[5])
        for row in articles[:30]
    ]
    rows += [
        make_feed_row(
            f"a{n}",
            str(_make_random_date(rng)),
            "Again!",
            _make_random_body(rng, n),
            "Sport",
        )
        for n in range(20, 45)
    ]
    rows += [
        make_feed_row(
            "live",
            str(_make_random_date(rng)),
            f"v{n % 4}",
            _make_random_body(rng, n),
            SECTIONS[n % 6],
        )
        for n in range(60)
    ]
    rows += [
        make_feed_row(f"d{n}", raw_date, "t", "body", "Dates")
        for n, raw_date in enumerate(RAW_DATE_STRINGS)
    ]
    rows += [
        make_feed_row(f"b{n}", "2018-05-02", "t", text, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        make_feed_row(text, "2018-05-03", text, "body", text)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        make_feed_row(f"cap{n}", "2018-05-04", "t", f" é{'x' * n} y ", "Long")
        for n in (32763, 32764, 32765, 40000)
    ]
    rows += [
        make_feed_row("mover", f"{year}-03-01", "t", "body", "Dates")
        for year in (2016, 2017, 2019)
    ]
    return [
        *rows,
        *rows[:5],
        make_feed_row("undated", "2018-06-01", "t", "body", "Dates"),
    ]


def _make_feed_records() -> list[tuple]:
    def make_record(
        row_no: str = "1",
        body: str = "b",
        is_hosted: str = "True",
        raw_date: str = "2018-05-01",
    ) -> str:
        return f"{row_no},api,{body},id,{is_hosted},p,P,s,S,article,{raw_date},title,url,teaser"

    header = ",".join(FEED_COLUMNS)
    texts = [
        header,
        "",
        " ",
        header,
        make_record(),
        make_record(),
        "," * 13,
        "1,short",
        make_record() + ",extra",
        make_record() + "\n",
    ]
    row_numbers = (
        "+7",
        "-2147483648",
        "2147483648",
        "0" * 30 + "1",
        " 1",
        "1.0",
        "١",
        '"3"',
        "",
    )
    texts += [make_record(row_no=row_no) for row_no in row_numbers]
    texts += [
        make_record(is_hosted=value)
        for value in ("FALSE", "yes", "1", " true", '"tRuE"', '""', "falſe")
    ]
    texts += [
        make_record(raw_date=f'"{raw_date}"') for raw_date in RAW_DATE_STRINGS[1:]
    ]
    texts += [
        make_record(body='"' + text.replace('"', '""') + '"')
        for text in EDGE_CASE_TEXTS[1:]
    ]
    texts += [
        make_record(body=malformed)
        for malformed in (
            '"open',
            'stray"quote',
            '"a\\"b"',
            '"a" ',
            "line\nbreak",
            "a\rb",
        )
    ]
    texts += [make_record(body='"' + 'a""' * 20000 + '"')]
    rows = [(n, "one.csv", n + 1, text) for n, text in enumerate(texts)]
    return [
        *rows,
        (900, "headless.csv", 2, header),
        (901, "two.csv", 1, make_record()),
        (902, "two.csv", 2, make_record()),
    ]


def _make_article_loads(rng: random.Random, articles: list[tuple]) -> list[tuple]:
    contents = [
        (row[0], row[1] and row[1].date(), *row[2:])
        for row in articles[:6] + articles[-6:]
    ]
    contents += [
        (
            f"a{n}",
            _make_random_date(rng),
            "fixed",
            _make_random_body(rng, n + 1),
            "u",
            "Sport",
        )
        for n in range(3, 25)
    ]
    contents += [
        (
            f"new{n % 15}",
            _make_random_date(rng),
            "new",
            _make_random_body(rng, n),
            "u",
            SECTIONS[n % 6],
        )
        for n in range(25)
    ]
    contents += [
        (
            "live",
            _make_random_date(rng) if n % 5 else None,
            "v",
            _make_random_body(rng, n),
            "u",
            "Sport",
        )
        for n in range(45)
    ]
    contents += [
        (f"odd{n}ｚ", date(2018, 11, 4), text, text, text, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    contents += [
        ("alone", date(2018, 11, 1), "moved", "trade fresh fresh", "u", "Solo"),
        ("copy0", None, None, None, None, None),
        ("copy1", date(2018, 11, 30), "C", "withdrawn fresh", "u", "Wire"),
    ]
    contents += [
        (None, date(2018, 11, 1), *texts, "u", None)
        for texts in (
            ("a", "cup"),
            ("a", "cup"),
            ("A", "cup"),
            ("acup", ""),
            ("acup", None),
            (None, "acup"),
        )
    ]
    batch_ids = [rng.randrange(1, 6) if n > 11 else 1 for n in range(len(contents))]
    rows = [
        (n, batch_id, datetime(2018, 11, 1, 23, 30) + timedelta(3 * batch_id), *content)
        for n, (batch_id, content) in enumerate(zip(batch_ids, contents, strict=True))
    ]
    rows += rows[::9]
    rng.shuffle(rows)
    return rows


def _make_tracked_topics() -> list[tuple]:
    october, november, december = (date(2018, month, 1) for month in (10, 11, 12))
    topics = [
        (october, november, ["trade", "union", "vote"], [0.2, 0.5, 0.2]),
        (october, november, ["rugby", "cup"], [0.03125, 0.00004]),
        (november, december, ["trade", "deal", "news"], [0.1, 0.2, 0.3]),
        (november, december, ["trade", "deal", "news"], [0.1, 0.2, 0.3]),
        (
            november,
            december,
            ["CUP", "cup", None, "Coach", "the"],
            [0.1, 0.2, 0.3, None, 0.00005],
        ),
        (
            november,
            december,
            ["film", "cast", "trade", "cup", "fresh"],
            [math.nan, math.inf, -0.00001, 0.0, 2.5],
        ),
        (
            november,
            december,
            ["ÉRVONA", "🙂", "ｚ", "it's", "back\\slash", "${spark.master}", "a b", ""],
            [1.0] * 7,
        ),
        (november, december, ["absent"], [0.5, 0.5]),
        (november, december, [], []),
        (date(2018, 11, 30), date(2018, 11, 30), ["wire", "report"], [1e-300, 1e-300]),
        (date(2016, 2, 29), date(2016, 3, 1), ["only", "month"], [12345.678951, 1.0]),
        (december, november, ["trade"], [1.0]),
        (
            date(1900, 1, 1),
            date(2999, 12, 31),
            ["trade", "whistle", "unseen"],
            [0.4, 0.4, 0.2],
        ),
        (december, date(2019, 1, 1), ["union", "trade"], [0.5, 0.25]),
    ]
    return [(n, *topic) for n, topic in enumerate(topics, start=1)]


def _searches() -> list[tuple]:
    early_date = date(2018, 11, 2)
    late_date = date(2018, 11, 30)
    searches = [(text, None, None, None) for text in EDGE_CASE_TEXTS]
    searches += [("the  TRADE deal", None, None, limit) for limit in (-1, 0, 1, 40)]
    searches += [
        ("trade", *date_range, 3)
        for date_range in (
            (early_date, early_date),
            (late_date, early_date),
            (late_date, None),
            (None, early_date),
        )
    ]
    searches += [
        (text, None, None, 5)
        for text in ("trade trade", "final cup final", "final whistle", "unseen", "rad")
    ]
    return [(n, *search) for n, search in enumerate(searches)]


def _make_run_requests() -> list[tuple]:
    defaults = (None, None, None)
    runs = [
        (mode, None, None, *defaults)
        for mode in ("trend", "extract", "Trend", "", None)
    ]
    runs += [("extract", raw_date, None, *defaults) for raw_date in RAW_DATE_STRINGS]
    runs += [
        ("trend", "2018-11-01", "2018-12-01", 5, 7, 5),
        ("trend", "2018-10-01", None, 1, 3, 2),
        ("trend", "2018-10-01", None, 3, 500, 1),
        ("trend", "2016-02-01", "2016-03-01", *defaults),
        ("trend", "2018-12-01", "2018-11-01", *defaults),
        ("trend", "soon", None, 0, None, None),
        ("trend", None, None, None, None, -1),
        ("extract", "1900-01-01", "9999-12-31", *defaults),
    ]
    return [(n, *run) for n, run in enumerate(runs)]
