"""Test helpers for building small DataFrames and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedbook.schema.books import BOOKS, SCHOOL_DIRECTORY
from deedbook.schema.feed import FEED

SOURCE_TABLES = {FEED.name: FEED, **BOOKS, SCHOOL_DIRECTORY.name: SCHOOL_DIRECTORY}


def _to_arrow_table(schema, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def make_table_df(spark, table, rows):
    """Create a DataFrame with the table's schema from dict rows. Missing columns are null."""
    return (
        spark.createDataFrame(_to_arrow_table(table.schema, rows), table.schema)
        if rows
        else table.empty(spark)
    )


def make_source(spark, **rows_by_table):
    """Create a DataFrame for each source table from dict rows. Omitted tables are empty."""
    return {
        name: make_table_df(spark, table, rows_by_table.get(name))
        for name, table in SOURCE_TABLES.items()
    }


def write_table(path, table, rows):
    Path(path).parent.mkdir(exist_ok=True)
    pq.write_table(_to_arrow_table(table.schema, rows), path)


def write_tables(source_dir, rows_by_table):
    """Write each source table to Parquet from dict rows and return the directory path."""
    for name, table in SOURCE_TABLES.items():
        write_table(f"{source_dir}/{name}.parquet", table, rows_by_table.get(name, []))
    return str(source_dir)


def records(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect rows as tuples in DataFrame order, optionally selecting only the given columns."""
    return [tuple(row[column] for column in columns or row) for row in records(df)]


def get_shuffled_columns(plans):
    """Return the input column names of each shuffle (Exchange) in the query plans."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def run_sql(source_dir, query):
    """Run a DuckDB query against the Parquet tables in a source directory."""
    with duckdb.connect() as conn:
        for name in SOURCE_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        return pa.table(conn.sql(query))


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match in any order: floats within a tolerance, other values exactly."""
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def get_row_key(row):
        return tuple(
            item for item in sorted(row.items()) if item[0] not in float_columns
        )

    actual_by_key = Counter(map(get_row_key, actual))
    expected_by_key = Counter(map(get_row_key, expected))
    assert (
        list((actual_by_key - expected_by_key).elements())
        == list((expected_by_key - actual_by_key).elements())
        == []
    )
    for name in float_columns:
        actual_by_key, expected_by_key = (
            {get_row_key(row): row[name] for row in rows if row[name] is not None}
            for rows in (actual, expected)
        )
        assert actual_by_key == pytest.approx(expected_by_key, rel=1e-9, abs=1e-9)


def assert_matches_sql(df, source_dir, query):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(source_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@contextmanager
def session_settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
