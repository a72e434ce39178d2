"""DataFrames built from literal values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows))))).coalesce(1)
