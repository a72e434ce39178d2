"""Tests for reading and writing CSV feed deliveries. All edge-case text is synthetic."""

import csv
import gzip
import io
import os
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from deedbook.schema.feed import FEED_FIELDS, OMITTABLE_FIELDS
from deedbook.schema.model import SchemaError
from deedbook.sources.csv_records import cell_value, read_csv_records
from deedbook.sources.feed_csv import read_feed_csv, write_feed_csv
from tests.awkward import feed_line
from tests.support import records, session_settings, make_source, collect_tuples

EDGE_CASE_TEXTS = [
    'a "b", c',
    '""',
    '"',
    "end\\",
    '\\"',
    " pad\t",
    "two\nlines\n",
    "cr\rlf\r\n",
    "#1",
    "007",
    "é🏠",
    "\x00",
]


def write_file(path, lines, fields=tuple(FEED_FIELDS), encoding="utf-8", line_end="\n"):
    opener = gzip.open if path.suffix == ".gz" else open
    with opener(path, "wt", encoding=encoding, newline="") as file:
        writer = csv.DictWriter(
            file, fields, extrasaction="ignore", lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(lines)


def get_field_values(lines):
    return [[line[name] or "" for name in FEED_FIELDS] for line in lines]


def read_in_order(spark, folder, **options):
    return read_feed_csv(spark, str(folder), **options).orderBy("line_id")


def make_edge_case_lines():
    return [
        feed_line(n, **dict.fromkeys(FEED_FIELDS, text))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_round_trip_preserves_content_and_order(spark, tmp_path, awkward_tables):
    lines = awkward_tables["deal_feed"] + make_edge_case_lines()
    write_feed_csv(
        make_source(spark, deal_feed=lines)["deal_feed"], str(tmp_path / "out")
    )
    actual = records(read_in_order(spark, tmp_path / "out"))
    lines.sort(key=lambda line: (line["delivered_on"], line["line_id"]))
    assert get_field_values(actual) == get_field_values(lines)
    delivery_dates = [line["delivered_on"] for line in lines]
    expected_positions = [
        (day, n - delivery_dates.index(day) + 1) for n, day in enumerate(delivery_dates)
    ]
    assert [
        (line["delivered_on"], line["record_no"]) for line in actual
    ] == expected_positions


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_python_csv_output_without_data_loss(spark, tmp_path, line_end):
    lines = [
        *make_edge_case_lines(),
        dict.fromkeys(FEED_FIELDS),
        dict(zip(FEED_FIELDS, FEED_FIELDS)),
    ]
    write_file(tmp_path / "feed.csv", lines, line_end=line_end)
    assert get_field_values(
        records(read_in_order(spark, tmp_path))
    ) == get_field_values(lines)


def test_maps_columns_by_header_per_file(spark, tmp_path):
    required_fields = [name for name in FEED_FIELDS if name not in OMITTABLE_FIELDS]
    write_file(
        tmp_path / "2024-02-01 part 9.csv",
        [feed_line(1)],
        ["remark", *reversed(FEED_FIELDS)],
    )
    write_file(
        tmp_path / "2024-02-01 part 10.csv",
        [feed_line(2)],
        required_fields,
        encoding="utf-8-sig",
        line_end="\r\n",
    )
    write_file(tmp_path / "2024-02-01 part 11.csv", [])
    write_file(tmp_path / "undated.csv.gz", [feed_line(3)])
    feed_df = read_in_order(spark, tmp_path, undated_on=date(2024, 5, 5))
    assert collect_tuples(
        feed_df, "delivered_on", "record_no", "raw_id", "asking_price", "service_type"
    ) == [
        (date(2024, 2, 1), 1, "1", "$1,050,000", "Sell"),
        (date(2024, 2, 1), 2, "2", "", "Sell"),
        (date(2024, 5, 5), 1, "3", "$1,050,000", "Sell"),
    ]


def test_large_multiline_file_preserves_order_across_partitions(spark, tmp_path):
    addresses = [
        *EDGE_CASE_TEXTS,
        "a\r\nb",
        "\n\n",
        'spans,\r\n"several" pieces\n' * 500,
    ]
    lines = [
        feed_line(n, property_address=addresses[n % len(addresses)]) for n in range(300)
    ]
    lines[::7] = [dict(zip(FEED_FIELDS, FEED_FIELDS))] * len(lines[::7])
    write_file(tmp_path / "a.csv", lines[:200], FEED_FIELDS[::-1], line_end="\r\n")
    write_file(tmp_path / "b.csv", lines[200:])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 10
        actual = records(read_in_order(spark, tmp_path))
    assert get_field_values(actual) == get_field_values(lines)
    assert [line["record_no"] for line in actual] == list(range(1, 301))


def test_records_match_python_csv_reader_across_partition_boundaries(spark, tmp_path):
    rng = random.Random(1)
    cells = [
        "",
        "a",
        '5" pipe',
        'x""y',
        '"a,b"',
        '""',
        '""""',
        '"\n"',
        '"a\r\n,""b"",\n\n"',
        '",\n,"',
        " \\",
    ]
    rows = [
        ",".join(rng.choices(cells, k=rng.randint(1, 4))) + rng.choice(["\n", "\r\n"])
        for _ in range(400)
    ]
    text = "".join(["\n", *rows, "unended"])
    (tmp_path / "odd.csv").write_text(text, newline="")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "61"}):
        parsed_df = read_csv_records(spark, str(tmp_path)).records.withColumn(
            "cells", F.transform("cells", cell_value)
        )
    expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    assert sorted(collect_tuples(parsed_df, "number", "cells")) == list(
        enumerate(expected)
    )


def test_undated_file_uses_modification_date(spark, tmp_path):
    write_file(tmp_path / "feed.csv", [feed_line(1)])
    os.utime(
        tmp_path / "feed.csv", (0, datetime(2021, 3, 4, 0, 30, tzinfo=UTC).timestamp())
    )
    assert collect_tuples(read_in_order(spark, tmp_path), "delivered_on") == [
        (date(2021, 3, 4),)
    ]


def test_rejects_file_missing_required_column(spark, tmp_path):
    write_file(tmp_path / "good.csv", [feed_line(1)])
    write_file(
        tmp_path / "short.csv",
        [feed_line(2)],
        [name for name in FEED_FIELDS if name != "sqft"],
    )
    with pytest.raises(
        SchemaError, match=r"short\.csv lacks the required columns sqft"
    ):
        read_feed_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "rest, fault",
    [('\n1,"2 Elm\n', "never closes"), (',"remark"\r1,2\r', "with CR alone")],
)
def test_rejects_file_with_ambiguous_record_boundaries(spark, tmp_path, rest, fault):
    (tmp_path / "feed.csv").write_text(",".join(FEED_FIELDS) + rest, newline="")
    with pytest.raises(SchemaError, match=fault):
        read_feed_csv(spark, str(tmp_path))
