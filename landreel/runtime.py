"""Helpers for shared scratch storage, lineage truncation and partition sizing."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONCURRENT_ACTIONS = 8
# Sorting or aggregating this many narrow rows takes about 100-200 MB of memory.
ROWS_PER_TASK = 1_000_000
SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="landreel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write a reliable checkpoint, which survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def observed(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach ``aggregates`` as observed metrics, collected by the next action on the returned DataFrame."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute ``aggregates`` over them in the same pass."""
    rows, observation = observed(rows, **aggregates)
    return materialize(rows), observation.get


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` by writing them to Parquet in the shared directory and reading them back.

    Prefer this to ``materialize`` for large, narrow DataFrames that are read repeatedly, and in loops. A
    checkpoint keeps its plan's size estimate, which repeated self-joins grow exponentially until planning stalls.
    """
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` as Parquet and count them in the same pass."""
    rows, observation = observed(rows, count=count("*"))
    return staged(rows), observation.get["count"]


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Pin a scan's partitioning without persisting it, so that multiple passes see the same partitions.

    Spark otherwise recomputes the split size for each query from the number of cores available at the time.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def task_count(spark: SparkSession, work: float = 0) -> int:
    """Return the task count for an expensive stage: the larger of the core and shuffle partition counts.

    If the estimated row count ``work`` is large, return a multiple of that to keep tasks small.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    parallelism = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return parallelism * max(math.ceil(work / (parallelism * ROWS_PER_TASK)), 1)


@contextmanager
def bounded_scans(spark: SparkSession, work: float) -> Iterator[None]:
    """Temporarily raise the minimum number of file scan partitions to suit an estimated ``work`` rows.

    Spark splits by bytes, and 128 MB of Parquet can hold tens of millions of narrow rows, all of which a
    task keeps in its hash table or shuffle buffer. The previous session setting is restored on exit.
    """
    previous_setting = spark.conf.get(SCAN_TASKS_SETTING, None)
    num_tasks = math.ceil(work / ROWS_PER_TASK)
    if num_tasks <= int(previous_setting or spark.sparkContext.defaultParallelism):
        yield
        return
    spark.conf.set(SCAN_TASKS_SETTING, num_tasks)
    try:
        yield
    finally:
        if previous_setting is None:
            spark.conf.unset(SCAN_TASKS_SETTING)
        else:
            spark.conf.set(SCAN_TASKS_SETTING, previous_setting)


def spread(rows: DataFrame, *keys: str | Column, work: float = 0) -> DataFrame:
    """Repartition ``rows`` by ``keys`` before a step that is expensive relative to its input size.

    The partition count is explicit because adaptive query execution would coalesce partitions with few input bytes.
    """
    return rows.repartition(task_count(rows.sparkSession, work), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_literal_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a small in-memory list of rows, such as model coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
