"""Read text files into rows of ``line_no``, ``file_name`` and ``line``, the input schema of every parser."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from landreel.functions.text import with_columns_evaluated_once
from landreel.operators.joins import lookup_join
from landreel.operators.ranking import with_running_totals
from landreel.runtime import materialize, pin_partitions
from landreel.sources.tables import max_batch_bytes

LINE_SCHEMA = "line_no bigint, file_name string, line string"
# Status that parsers assign to a valid line.
STATUS_OK = "ok"


@dataclass(frozen=True)
class ParseResult:
    """Parser output: valid rows in ``typed``, and invalid lines with their ``status`` in ``unsound``.

    Each DataFrame has its own query plan. Finding the invalid lines takes one regex match per line,
    which is much cheaper than caching a shared intermediate result.
    """

    typed: DataFrame
    unsound: DataFrame

    @property
    def sound(self) -> DataFrame:
        """The valid rows without the raw ``line`` column."""
        return self.typed.drop("line")

    def rejected(self, *ignored_statuses: str) -> DataFrame:
        """Return the invalid lines, excluding those with one of the ``ignored_statuses``, such as headers."""
        return self.unsound.filter(~col("status").isin(list(ignored_statuses)))

    def requiring(self, condition: Column, status: str) -> Self:
        """Return a result in which rows that fail a job-specific ``condition`` are also invalid, with ``status``."""
        failed_df = self.typed.filter(~condition.eqNullSafe(True)).withColumn(
            "status", lit(status)
        )
        return ParseResult(
            self.typed.filter(condition),
            self.unsound.union(failed_df.select(self.unsound.columns)),
        )


def filter_valid_lines(lines: DataFrame, status: Column) -> DataFrame:
    """Return the lines whose ``status`` is ``STATUS_OK``."""
    return (
        with_columns_evaluated_once(lines, status=status)
        .filter(col("status") == STATUS_OK)
        .drop("status")
    )


def filter_invalid_lines(lines: DataFrame, status: Column) -> DataFrame:
    """Return the lines whose ``status`` is not ``STATUS_OK``, including the ``status`` column."""
    return with_columns_evaluated_once(lines, status=status).filter(
        col("status") != STATUS_OK
    )


def _to_unnumbered_lines(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "CAST(NULL AS bigint) AS line_no",
        "_metadata.file_path AS file_name",
        "value AS line",
    )


def read_lines(
    spark: SparkSession, path: str | list[str], numbered: bool = True
) -> DataFrame:
    """Read text files into one row per line, preserving bytes that are not valid UTF-8.

    ``line_no`` starts at 1 and continues across files in file name order. Numbering takes an extra
    pass, so jobs that do not depend on line order can set ``numbered=False`` to leave it null.
    """
    text = spark.read.text(path)
    if not numbered:
        return _to_unnumbered_lines(text)
    # Spark reads a file in splits, and within one split these ids are consecutive.
    lines = pin_partitions(
        text.selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS id",
            "binary(value) AS line",
        )
    )
    split_key = ["file_name", "split_start"]
    split_sizes = materialize(
        lines.groupBy(*split_key).agg(
            F.max("id").alias("last_id"), count("*").alias("lines")
        )
    )
    split_offsets = with_running_totals(
        split_sizes, [], split_key, ["lines"]
    ).selectExpr(*split_key, "lines_so_far - last_id AS shift")
    numbered_lines = lookup_join(lines, split_offsets, split_key)
    return numbered_lines.selectExpr(
        "id + shift AS line_no", "file_name", "string(line) AS line"
    )


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of text files as they arrive in ``input_dir``, with a null ``line_no``."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes(spark))
    return _to_unnumbered_lines(reader.text(input_dir))
