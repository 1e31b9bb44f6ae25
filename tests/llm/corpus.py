"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import itertools
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from broadsheet.runtime import create_local_df

SYLLABLES = [
    "ba",
    "ko",
    "mi",
    "ne",
    "pu",
    "ra",
    "sé",
    "to",
    "vi",
    "zu",
    "ña",
    "ör",
    "de",
    "fa",
]
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=length)
]
CUMULATIVE_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 10) for rank in range(len(VOCABULARY)))
)

# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_NAMES = (
    "row key bucket digest text_id n_copies first_id origin start label rank place range words block epoch "
    "ruling _salt a.b a`b"
).split()


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=CUMULATIVE_WEIGHTS, k=n_words
        )
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null and duplicate ids, a duplicate row, and null, empty, blank, non-ASCII and very long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "one"),
        (904, generate_text(60, 904)),
        (904, generate_text(60, 904)),
        (905, generate_text(70, 905)),
        (905, f"{generate_text(70, 905)} {generate_text(70, 906)}"),
        (None, generate_text(80, 907)),
        (None, f"{generate_text(20, 908)} {generate_text(60, 904)}"),
        (None, None),
        (-909, "😀 naïve café\r\n\r\n日本語  \x00 " * 9),
        (910, generate_text(30_000, 910)),
        (911, "x" * 20_000),
    ]


def make_df(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    return create_local_df(spark, rows, schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def preserves_clashing_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
