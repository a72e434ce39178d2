"""Read CSV files of any size and width in parallel, with support for multiline quoted values.

Spark divides each file into input splits on line boundaries (the ``piece`` column). A split may start inside
a quoted value, so its quote state is tracked for both possible initial states. One summary row per split is
then used to resolve the actual state, and only the lines of multiline records need to be reassembled.

Split boundaries can differ between scans, so the lines are materialized. Gzipped files are not splittable
and are rescanned instead.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from deedbook.operators.joins import lookup
from deedbook.sources.scratch import materialize

# A quote opens a value only at the start of a cell. Embedded quotes are doubled, and backslashes are literal.
_CELL_PATTERN = r'(?>"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_INITIAL_QUOTE_STATES = {"if_outside": 0, "if_inside": 1}


class CsvRecords(NamedTuple):
    """Parsed CSV records, headers and file metadata.

    ``records`` has one row per record: its ``file``, zero-based ``number`` within the file, and raw ``cells``.
    ``headers`` has the first record of each file.
    ``files`` has one row per file: ``file``, ``modified_at``, the ``records`` count and an ``ends_in_quotes`` flag.
    """

    records: DataFrame
    headers: DataFrame
    files: DataFrame


def read_csv_records(spark: SparkSession, location: str) -> CsvRecords:
    """Read all UTF-8 files under ``location``. Records end with LF or CRLF; blank lines between them are skipped."""
    lines = _track_quote_state(_scan_lines(spark, location))
    if all(file.endswith(".gz") for file in lines.inputFiles()):
        staged_lines = materialize(
            lines.where("if_outside.is_part OR if_outside.records <= 1 OR ends_batch")
        )
    else:
        staged_lines = lines = materialize(lines)
    splits = materialize(_resolve_split_states(staged_lines))
    ends_in_quotes = (F.max_by("ends_inside", "piece") == 1).alias("ends_in_quotes")
    files = splits.groupBy("file", "modified_at").agg(
        F.sum("records").alias("records"), ends_in_quotes
    )

    numbered_lines = _numbered(staged_lines, splits)
    single_line_records = (
        _numbered(lines, splits)
        .where("NOT actual.is_part")
        .select("file", "number", "text")
    )
    # The first predicate is implied by the second, but can be pushed down below the join.
    header_lines = numbered_lines.where(
        "(if_outside.records <= 1 OR if_inside.records = 0) AND number = 0"
    )
    records = single_line_records.unionByName(
        _assemble_multiline_records(numbered_lines.where("actual.is_part"))
    )
    return CsvRecords(
        _parse_cells(records),
        _parse_cells(_assemble_multiline_records(header_lines)),
        files,
    )


def cell_value(cell: Column) -> Column:
    """Unquote and unescape a cell. A cell with text after the closing quote is returned unchanged."""
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


def _scan_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read each line and compute its final quote state (0 = outside, 1 = inside) for both initial states."""

    def ends_in_quotes(text: Column, default_state: int) -> Column:
        return F.when(
            F.col("value").contains('"'),
            (~text.rlike(_COMPLETE_RECORD_PATTERN)).cast("int"),
        ).otherwise(default_state)

    return spark.read.text(location, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("text"),
        ends_in_quotes(F.col("value"), 0).alias("from_outside"),
        ends_in_quotes(F.concat(F.lit('"'), "value"), 1).alias("from_inside"),
    )


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the ``from_outside``/``from_inside`` transitions into the columns ``_quote_state_before`` needs.

    A transition preserves the state, toggles it, or resets it to a fixed value. The current state is
    therefore the value of the last reset with all later toggles applied.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = F.count_if(F.col("from_outside") > F.col("from_inside")).over(
        preceding
    )
    reset = F.when(
        F.col("from_outside") == F.col("from_inside"),
        F.col("from_inside") + F.col("flips"),
    )
    return transitions.withColumn("flips", toggle_count).withColumn(
        "setting", F.last(reset, ignorenulls=True).over(preceding)
    )


def _quote_state_before(initial_state: int) -> Column:
    return (F.coalesce("setting", F.lit(initial_state)) + F.col("flips")) % 2


def _quote_state_after(initial_state: int) -> Column:
    return F.when(
        _quote_state_before(initial_state) == 1, F.col("from_inside")
    ).otherwise(F.col("from_outside"))


def _track_quote_state(lines: DataFrame) -> DataFrame:
    """Add each line's parser state for both possible initial quote states of its split.

    ``is_part`` flags lines of a multiline record, and ``records`` is the running count of records started.
    ``ends_batch`` flags the last line of each Arrow batch slice, which includes the last line of each split.

    A scan task reads a split's lines in order, so no shuffle or sort is needed.
    """
    passthrough_schema = lines.drop("from_outside", "from_inside").schema
    state_schema = StructType.fromDDL("is_part boolean, ends_inside int, records long")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_states = {}
        for batch in batches:
            for chunk in _slice_by_split(batch):
                split_key = chunk["file"][0].as_py(), chunk["piece"][0].as_py()
                columns = {name: chunk[name] for name in passthrough_schema.names}
                for state_col, initial_state in _INITIAL_QUOTE_STATES.items():
                    columns[state_col] = _track_split_quote_state(
                        chunk,
                        *split_states.get(
                            (split_key, initial_state), (initial_state, 0)
                        ),
                    )
                    last_state = columns[state_col][-1].as_py()
                    split_states[split_key, initial_state] = (
                        last_state["ends_inside"],
                        last_state["records"],
                    )
                yield pa.record_batch(
                    columns | {"ends_batch": np.arange(len(chunk)) == len(chunk) - 1}
                )

    schema = StructType(
        [
            *passthrough_schema,
            *(
                StructField(state_col, state_schema)
                for state_col in _INITIAL_QUOTE_STATES
            ),
        ]
    )
    schema.add("ends_batch", "boolean")
    return lines.withColumn("is_blank", _is_blank().cast("int")).mapInArrow(
        process_batches, schema.toNullable()
    )


def _slice_by_split(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    is_boundary = pc.or_(
        *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in ("file", "piece"))
    )
    bounds = [
        0,
        *np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1,
        len(batch),
    ]
    return [batch[start:stop] for start, stop in pairwise(bounds) if start < stop]


def _track_split_quote_state(
    batch: pa.RecordBatch, initial_state: int, record_offset: int
) -> pa.StructArray:
    """Compute the parser state for consecutive lines of a split, using the same rule as ``_compose_transitions``.

    ``initial_state`` and ``record_offset`` are the quote state and record count before the first line.
    """
    from_outside, from_inside, is_blank = (
        batch[name].to_numpy() for name in ("from_outside", "from_inside", "is_blank")
    )
    toggle_count = np.cumsum(from_outside > from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(batch)), -1)
    )
    state_after = (
        np.append(from_inside + toggle_count, initial_state)[last_reset_index]
        + toggle_count
    ) % 2
    state_before = np.append(initial_state, state_after[:-1])
    record_count = record_offset + np.cumsum((state_before == 0) & (is_blank == 0))
    fields = {
        "is_part": state_before + state_after > 0,
        "ends_inside": state_after.astype(np.int32),
        "records": record_count,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's actual quote states, record count and record offset.

    The windows are cheap because they run over one row per split, roughly one per scan task.
    """
    file_window = Window.partitionBy("file").orderBy("piece")
    final_states = [
        F.max_by(state_col, "at").alias(state_col)
        for state_col in _INITIAL_QUOTE_STATES
    ]
    splits = lines.groupBy("file", "modified_at", "piece").agg(*final_states)
    transitions = splits.selectExpr(
        "*",
        "if_outside.ends_inside AS from_outside",
        "if_inside.ends_inside AS from_inside",
    )
    return (
        _compose_transitions(transitions, file_window)
        .withColumns(
            {
                "starts_inside": _quote_state_before(0),
                "ends_inside": _quote_state_after(0),
            }
        )
        .withColumn("records", _select_resolved_state()["records"])
        .withColumn(
            "records_before", F.sum("records").over(file_window) - F.col("records")
        )
        .select(
            "file",
            "modified_at",
            "piece",
            "starts_inside",
            "ends_inside",
            "records",
            "records_before",
        )
    )


def _numbered(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Add each line's record ``number`` within its file, dropping blank lines between records."""
    return (
        lookup(
            lines,
            splits.select("file", "piece", "starts_inside", "records_before"),
            ["file", "piece"],
        )
        .withColumn("actual", _select_resolved_state())
        .withColumn("number", F.col("records_before") + F.col("actual.records") - 1)
        .where(F.col("actual.is_part") | ~_is_blank())
    )


def _select_resolved_state() -> Column:
    return F.when(F.col("starts_inside") == 1, F.col("if_inside")).otherwise(
        F.col("if_outside")
    )


def _is_blank() -> Column:
    return F.col("text").isin("", "\r")


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("piece", "at", "text")))["text"]
    return lines.groupBy("file", "number").agg(
        F.array_join(sorted_lines, "\n").alias("text")
    )


def _parse_cells(records: DataFrame) -> DataFrame:
    text = F.when(
        F.col("text").endswith("\r"), F.left("text", F.length("text") - 1)
    ).otherwise(F.col("text"))
    cells = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
    )
    return records.select("file", "number", cells.alias("cells"))
