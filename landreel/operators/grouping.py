"""High-cardinality aggregation with bounded task sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from landreel.runtime import bounded_scans, task_count

# Any value outside the top k accounts for less than about 1 / MAX_HEAVY_VALUES of the rows.
MAX_HEAVY_VALUES = 1000
HEAVY_ROWS = 100_000


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    like: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)``, scaling the partition count to the row count.

    With small groups, partial aggregation does not reduce the shuffle and holds a whole input split in
    memory, so the rows are hash-partitioned on the first key before aggregating. Only that key's heavy
    hitters, detected with a top-k sketch, use map-side partial aggregation.

    If ``like`` is given, the sketch scans it instead of ``rows``. It should have the same values for the
    first key and be cheaper to compute. If ``store`` is given, it is called to materialize the result,
    and the input is also scanned in tasks of bounded size.
    """
    key_hash = xxhash64(keys[0])
    key_hashes = (rows if like is None else like).select(key_hash.alias("digest"))
    row_count, top_k = key_hashes.selectExpr(
        "count(*)", f"approx_top_k(digest, {MAX_HEAVY_VALUES})"
    ).first()
    hot_hashes = [value for value, n in top_k if n > HEAVY_ROWS]
    n_tasks = task_count(rows.sparkSession, row_count)
    unskewed = rows.filter(~key_hash.isin(hot_hashes)).withColumn(
        "_task", pmod(key_hash, lit(n_tasks)).cast("int")
    )
    aggregated = (
        unskewed.repartitionById(n_tasks, "_task")
        .groupBy("_task", *keys)
        .agg(*aggregates)
        .drop("_task")
    )
    if hot_hashes:
        aggregated = aggregated.unionByName(
            rows.filter(key_hash.isin(hot_hashes)).groupBy(*keys).agg(*aggregates)
        )
    if store is None:
        return aggregated
    with bounded_scans(rows.sparkSession, row_count):
        return store(aggregated)
