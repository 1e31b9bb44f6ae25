"""Split CSV files into records so that a quoting error affects only its own line.

Lines end in LF or CRLF, and line 1 is the header. After it, a record is the shortest well-formed sequence of lines:
each field either contains no quotes or line breaks, or is enclosed in quotes with inner quotes doubled. If no such
sequence exists, only the next line is treated as malformed, and parsing resumes after it. Line breaks inside quoted
fields are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    last,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from broadsheet.operators.joins import lookup_join
from broadsheet.runtime import materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on long article bodies.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_RECORD = rf"{FIELD}(?:,{FIELD})*+"
_UNTERMINATED_RECORD = rf'\A(?:{FIELD},)*+"{_QUOTED_TEXT}\z'

_SPLIT_KEYS = ["file", "split"]


def is_well_formed(record: Column) -> Column:
    """Check that every field is either correctly quoted or free of quotes and line breaks."""
    return record.rlike(rf"\A{_RECORD}\z")


def record_fields(record: Column) -> Column:
    """Split a well-formed record into a variable-length array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({FIELD})"), 1), unquote
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, starting ``line_no``, ``n_lines`` and ``csv_text`` for each non-empty record or malformed line.

    Large files are read in parallel, and the result does not depend on split boundaries. Each line is classified
    independently by whether it would leave a quote open at the start of a record, and by its effect on an already
    open quote. One summary row per file split is then used to derive each split's initial quote state.

    A line that opens no quote and cannot validly continue an open one is standalone in any state, so its text is
    never shuffled. This covers the common case of a single-line record with a quoted field.
    """
    lines = materialize(_read_lines_with_quote_flags(spark, path))
    lines_with_context = lookup_join(
        lines, materialize(_compute_split_contexts(lines)), _SPLIT_KEYS
    )
    line_no = col("slot") + col("shift")
    opens = col("opens")
    closes = col("closes")
    transition_cols = {
        "line_no": line_no,
        "reset": when(line_no == 1, 0).when(
            closes.isNotNull() & ~(opens & closes), opens.cast("int")
        ),
        "n_toggles": when((line_no > 1) & opens & closes, 1).otherwise(0),
        "decider": when(closes.isNotNull(), line_no),
    }
    is_unambiguous = ~opens & closes.eqNullSafe(False)
    lines_with_state = _with_quote_state(
        lines_with_context.withColumns(
            {**transition_cols, "line": when(~is_unambiguous, col("line"))}
        ),
        _SPLIT_KEYS,
        "slot",
    )
    is_continuation = (col("is_open") == 1) & coalesce("closes", "next_closes")
    resolved_df = lines_with_state.filter(~is_unambiguous & (line_no > 1)).select(
        "file",
        "line_no",
        "line",
        "opens",
        when(is_continuation, col("last_decider")).alias("opened_at"),
    )

    is_single_line = col("opened_at").isNull() & ~opens
    single_line_cols = ["file", "line_no", lit(1).alias("n_lines"), "line"]
    unambiguous_df = lines_with_context.filter(
        is_unambiguous & (line_no > 1)
    ).withColumn("line_no", line_no)
    single_line_df = unambiguous_df.select(*single_line_cols).union(
        resolved_df.filter(is_single_line).select(*single_line_cols)
    )
    lines_by_record = resolved_df.filter(~is_single_line).groupBy(
        "file", coalesce("opened_at", "line_no")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    records = single_line_df.union(
        lines_by_record.agg(count("*").cast("int"), array_join(sorted_lines, "\n"))
    )
    cleaned_df = records.withColumn("csv_text", _strip_trailing_cr(col("line"))).drop(
        "line"
    )
    return cleaned_df.filter(col("csv_text") != "")


def stream_records(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file`` and ``csv_text`` from a directory, splitting records as in ``read_records``.

    A streaming query cannot look across file splits, so each input file must fit in a single task's memory.
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    record_or_line_pattern = (
        rf"(?:\A[^\n]*+\n|(?!\A)\G)({_RECORD}\r?(?=\n|\z)|[^\n]*+)\n?"
    )
    records = regexp_extract_all("value", lit(record_or_line_pattern), 1)
    exploded_df = reader.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file"), explode(records)
    )
    return exploded_df.select(
        "file", _strip_trailing_cr(col("col")).alias("csv_text")
    ).filter(col("csv_text") != "")


def _read_lines_with_quote_flags(spark: SparkSession, path: str) -> DataFrame:
    """Flag whether each line ``opens`` a quote and ``closes`` an open one (false if malformed, null if no effect)."""
    line = col("value")
    has_quote = line.contains('"')
    as_continuation = concat(lit('"'), line)
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("slot"),
        line.alias("line"),
        (has_quote & line.rlike(_UNTERMINATED_RECORD)).alias("opens"),
        when(
            has_quote & ~as_continuation.rlike(_UNTERMINATED_RECORD),
            as_continuation.rlike(rf"\A{_RECORD}\r?\z"),
        ).alias("closes"),
    )


def _compute_split_contexts(lines: DataFrame) -> DataFrame:
    """Compute each split's offset from ``slot`` to line number (``shift``) and the quote state at its boundaries."""
    slot = col("slot")
    is_decider = col("closes").isNotNull()
    is_toggle = col("opens") & col("closes")
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("n_lines"),
        F.min(slot).alias("first_slot"),
        F.max(when(is_decider & ~is_toggle, struct(slot, "opens"))).alias("last_reset"),
        collect_list(when(is_toggle, slot)).alias("toggles"),
        F.max(when(is_decider, slot)).alias("decider"),
        min_by("closes", when(is_decider, slot)).alias("closes"),
    )
    n_preceding_lines = F.sum("n_lines").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("n_lines")
    line_offset = col("shift")
    # The header counts as a reset, so it never opens a quote.
    reset_line_no = greatest(
        col("last_reset.slot") + line_offset,
        when(col("first_slot") + line_offset == 1, 1),
    )
    summaries = splits.withColumn(
        "shift", n_preceding_lines + 1 - col("first_slot")
    ).select(
        *_SPLIT_KEYS,
        line_offset,
        "closes",
        when(reset_line_no == 1, 0)
        .otherwise(col("last_reset.opens").cast("int"))
        .alias("reset"),
        size(
            F.filter(
                "toggles",
                lambda toggle_slot: toggle_slot + line_offset
                > coalesce(reset_line_no, lit(0)),
            )
        ).alias("n_toggles"),
        (col("decider") + line_offset).alias("decider"),
        lit(0).alias("is_open"),
        lit(None).cast("bigint").alias("last_decider"),
        lit(False).alias("next_closes"),
    )
    return _with_quote_state(summaries, ["file"], "split").select(
        *_SPLIT_KEYS, line_offset, "is_open", "last_decider", "next_closes"
    )


def _with_quote_state(
    df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Compute whether a quote ``is_open`` before each line or split, where it opened, and whether it will close.

    A line that can both open and close a quote toggles the state. Any other line that closes or invalidates an open
    quote is a ``reset`` to its own ``opens`` flag. Both are *deciders*: an open quote starts at the previous decider
    and ends at the next. On input, the state columns hold the state at the window partition's boundaries, which is
    the fallback when no row in the partition determines a value.
    """
    preceding_window, following_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(direction(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (asc, desc)
    )
    toggle_count = col("toggled")
    return df.withColumn(
        "toggled", coalesce(F.sum("n_toggles").over(preceding_window), lit(0))
    ).withColumns(
        {
            "is_open": (
                coalesce(
                    last(col("reset") - toggle_count, True).over(preceding_window),
                    "is_open",
                )
                + toggle_count
            )
            % 2,
            "last_decider": coalesce(
                F.max("decider").over(preceding_window), "last_decider"
            ),
            "next_closes": coalesce(
                last("closes", True).over(following_window), "next_closes"
            ),
        }
    )


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
