"""Number the lines and records of files that are too large for one task, without shuffling their text.

A task sees only one split of a file, so it numbers rows relative to that split. One summary row per split then
provides the offset to add. For quoted CSV, the task also cannot tell whether its split starts inside quotes,
so it speculatively parses both cases and the summaries determine which one applies.

Both readers take splits with the ``FILE_KEY`` columns, ``split_start``, line-aligned ``content``, and ``is_last``.
They return the ``FILE_KEY`` columns, ``number`` and ``text``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    last,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from hirelake.functions import csv_text
from hirelake.scratch import PartitionedStage, staged
from hirelake.session import settings

FILE_KEY = ("folder", "file_name", "stamp")

_SPLIT_KEY = [*FILE_KEY, "split_start"]

# A line's parse state: whether it starts and ends inside quotes, and the running record count within its split.
_PARSE_STATE_TYPE = "struct<starts_open: boolean, ends_open: boolean, records: long>"

# Staged lines are partitioned by kind so that most are read only once: lines with no open quote at either end, lines
# with one only if their split starts inside quotes, and all other quoted lines plus the last line of every split.
_KINDS = _PLAIN, _QUOTED_IF_OPEN, _QUOTED_OR_LAST = range(3)


def lines_in_splits(splits: DataFrame) -> DataFrame:
    """Return each file's lines, numbered from 1."""
    lines = staged(_lines(splits))
    line_counts = lines.groupBy(*_SPLIT_KEY).agg(count("*").alias("lines"))
    offsets = staged(
        line_counts.select(
            *_SPLIT_KEY, (_sum_preceding_splits(col("lines")) + 1).alias("shift")
        )
    )
    return lines.join(offsets, _SPLIT_KEY).select(
        *FILE_KEY, (col("serial") + col("shift")).alias("number"), "text"
    )


def records_in_splits(splits: DataFrame) -> DataFrame:
    """Return each file's quote-aware CSV records, numbered from 1. Only multiline records are shuffled."""
    stage = PartitionedStage(splits.sparkSession, "kind")
    # Allowing more concurrent writers than partition values avoids a sort before the write.
    with settings(
        splits.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(len(_KINDS) + 1)},
    ):
        stage.add(_with_speculative_parse_states(_lines(splits)))
    plain, quoted_if_open, quoted_or_last = map(stage.read, _KINDS)
    start_states = staged(_compute_split_start_states(quoted_or_last))

    is_fragment = col("read.starts_open") | col("read.ends_open")
    lines = _numbered(
        plain.unionByName(quoted_if_open).unionByName(quoted_or_last), start_states
    )
    single_line_records = lines.filter(~is_fragment & (col("text") != "")).select(
        *FILE_KEY, "number", "text"
    )
    quoted_lines = _numbered(quoted_or_last, start_states).unionByName(
        _numbered(quoted_if_open, start_states.filter("entered_open"))
    )
    return single_line_records.unionByName(
        _assemble_records(quoted_lines.filter(is_fragment))
    )


def _numbered(lines: DataFrame, start_states: DataFrame) -> DataFrame:
    """Join lines to ``start_states``, adding the resolved parse state as ``read`` and the record ``number``."""
    lines = lines.join(start_states, _SPLIT_KEY).withColumn(
        "read", _resolve_parse_state()
    )
    return lines.withColumn("number", col("earlier_records") + col("read.records"))


def _lines(splits: DataFrame) -> DataFrame:
    """Explode splits into lines with a zero-based ``serial``, flagging the split with the file's trailing newline."""
    content = col("content")
    lines = when(col("split_start") == 0, csv_text.lines(content)).otherwise(
        csv_text.split_continuation_lines(content)
    )
    flagged_splits = splits.withColumn(
        "final_line_end",
        col("is_last") & (content.endswith("\n") | content.endswith("\r")),
    )
    return flagged_splits.select(
        *_SPLIT_KEY, "final_line_end", posexplode(lines).alias("serial", "text")
    )


def _over_preceding_splits(aggregate: Column) -> Column:
    return aggregate.over(
        Window.partitionBy(*FILE_KEY)
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_preceding_splits(value: Column) -> Column:
    return coalesce(_over_preceding_splits(F.sum(value)), lit(0))


def _resolve_parse_state() -> Column:
    return when(col("entered_open"), col("if_open")).otherwise(col("if_closed"))


def _with_speculative_parse_states(lines: DataFrame) -> DataFrame:
    """Add each line's parse state for a split starting outside (``if_closed``) and inside (``if_open``) quotes.

    A line either preserves the quote state, toggles it, or resets it to open or closed. The state after a line
    therefore follows from the last reset and the parity of the toggles since, which can be vectorized.
    The line's ``kind`` is derived from the two parse states.
    """

    def compute_parse_states(
        rows: pa.RecordBatch, in_quotes: bool, record_offset: int
    ) -> pa.StructArray:
        opens, stays_open, is_non_empty = (
            np.asarray(rows[flag]) for flag in ("opens", "stays_open", "filled")
        )
        toggle_count = np.cumsum(opens & ~stays_open)
        reset_index = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(rows)), -1)
        )
        ends_open = (
            np.where(
                reset_index >= 0,
                opens[reset_index] + toggle_count[reset_index],
                in_quotes,
            )
            + toggle_count
        ) % 2 == 1
        starts_open = np.append(in_quotes, ends_open[:-1])
        record_counts = record_offset + np.cumsum(
            is_non_empty & ~starts_open, dtype=np.int64
        )
        return pa.StructArray.from_arrays(
            [starts_open, ends_open, record_counts],
            ["starts_open", "ends_open", "records"],
        )

    def classify_lines(parses: list[pa.StructArray]) -> pa.Array:
        quoted_masks = [
            np.logical_or(parse.field("starts_open"), parse.field("ends_open"))
            for parse in parses
        ]
        kinds = np.select(quoted_masks, [_QUOTED_OR_LAST, _QUOTED_IF_OPEN], _PLAIN)
        kinds[-1] = _QUOTED_OR_LAST
        return pa.array(kinds, pa.int64())

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = (
                np.flatnonzero(np.asarray(batch["serial"])[1:] == 0) + 1
            ).tolist()
            for rows in (
                batch[start:end]
                for start, end in zip([0, *boundaries], [*boundaries, len(batch)])
            ):
                if rows["serial"][0].as_py() == 0:
                    states = [(False, 0), (True, 0)]
                parses = [compute_parse_states(rows, *state) for state in states]
                states = [
                    (parse[-1]["ends_open"].as_py(), parse[-1]["records"].as_py())
                    for parse in parses
                ]
                columns = [
                    *rows.select(input_columns).columns,
                    *parses,
                    classify_lines(parses),
                ]
                yield pa.record_batch(
                    columns, [*input_columns, "if_closed", "if_open", "kind"]
                )

    input_columns, text = lines.columns, col("text")
    flags = {
        "opens": csv_text.ends_inside_quotes(text, starts_inside=False),
        "stays_open": csv_text.ends_inside_quotes(text, starts_inside=True),
        "filled": text != "",
    }
    schema = f"{lines.schema.toDDL()}, if_closed {_PARSE_STATE_TYPE}, if_open {_PARSE_STATE_TYPE}, kind long"
    return lines.withColumns(flags).mapInArrow(parse_partition, schema)


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``entered_open``) and record offset (``earlier_records``).

    Like a single line, a whole split preserves, toggles or resets the quote state.
    """
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        *map(_aggregate_split_end_state, ("if_closed", "if_open"))
    )
    opens = col("if_closed.ends_open")
    stays_open = col("if_open.ends_open")
    toggle_count = col("flips")
    splits = splits.withColumn(
        "flips", _sum_preceding_splits((opens & ~stays_open).cast("int"))
    )
    last_reset = _over_preceding_splits(
        last(
            when(opens == stays_open, opens.cast("int") + toggle_count),
            ignorenulls=True,
        )
    )
    splits = splits.withColumn(
        "entered_open", (coalesce(last_reset, lit(0)) + toggle_count) % 2 == 1
    )
    return splits.select(
        *_SPLIT_KEY,
        "entered_open",
        _sum_preceding_splits(_resolve_parse_state()["records"]).alias(
            "earlier_records"
        ),
    )


def _aggregate_split_end_state(reading: str) -> Column:
    ends_open = max_by(f"{reading}.ends_open", "serial").alias("ends_open")
    return struct(ends_open, F.max(f"{reading}.records").alias("records")).alias(
        reading
    )


def _assemble_records(fragments: DataFrame) -> DataFrame:
    """Concatenate each record's lines, restoring the file's trailing newline if it is inside an unclosed quote."""
    text = array_join(
        sort_array(collect_list(struct("split_start", "serial", "text")))["text"], "\n"
    )
    trailing_newline = when(
        bool_and("read.ends_open") & bool_or("final_line_end"), "\n"
    ).otherwise("")
    return fragments.groupBy(*FILE_KEY, "number").agg(
        concat(text, trailing_newline).alias("text")
    )
