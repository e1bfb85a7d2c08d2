"""Readers for input tables: Parquet, CSV with schema inference, and small in-memory tables."""

import re
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

InMemoryTable = pd.DataFrame | pa.Table | Sequence


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read the table at ``<name>.parquet`` as a file stream, in micro-batches of bounded size."""
    # The file stream source requires a directory or a glob pattern; a glob also matches a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes(spark)
    )
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit of 1 GiB per core, so that a backlog is committed incrementally."""
    return spark.sparkContext.defaultParallelism << 30


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed CSV files with a header. If no schema is given, infer it with an extra pass."""
    return spark.read.csv(
        path, schema=schema, header=True, inferSchema=schema is None, nullValue="NA"
    )


def to_dataframe(
    spark: SparkSession,
    table: DataFrame | InMemoryTable,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Convert a pandas or Arrow table or a list of rows to a Spark DataFrame. Spark DataFrames pass through."""
    if isinstance(table, DataFrame):
        return table
    if isinstance(table, pd.DataFrame):
        # pandas casts integer columns with missing values to float; convert them back to nullable integers.
        table = pa.Table.from_pandas(table.convert_dtypes(), preserve_index=False)
    return spark.createDataFrame(table, schema)
