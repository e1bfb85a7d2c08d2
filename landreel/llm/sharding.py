"""Assign rows to shards by proportional stratified interleaving.

Each source's rows are randomly ordered and spaced evenly over the unit interval. Sorting all rows by
that position interleaves the sources, so any contiguous range contains each in proportion to its row
count. Only keys are ranked; full rows are shuffled once, to join them with their shard assignments.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from landreel.llm.columns import (
    digest,
    named,
    null_safe_key,
    restore_columns,
    set_aside,
)
from landreel.operators.joins import salted_join
from landreel.operators.ranking import with_rank
from landreel.runtime import staged


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's ``shard`` and its position within the shard (``slot``), both zero-based and contiguous.

    Shard row counts differ by at most one, and every shard, as well as every contiguous range of its slots,
    matches the overall source distribution. The result depends on the seed but not on input row order.
    Null sources and ids are treated as regular values. Rows with the same id are ordered by a hash of their
    content, and each duplicate row gets its own slot. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_docs = set_aside(
        docs,
        ["shard", "slot"],
        source=null_safe_key(named(source_column)),
        key=xxhash64(lit(seed), named(id_column)),
    ).withColumn(
        "identity", digest(to_json(struct("*"), {"ignoreNullFields": "false"}))
    )
    # The serial is only a tie-breaker, so that identical rows can be split across range partitions.
    keys = staged(
        keyed_docs.select(
            "source", "key", "identity", monotonically_increasing_id().alias("serial")
        )
    )

    # Give each source a random offset; otherwise all small sources would land in the middle shard.
    source_offset = xxhash64(lit(seed), "source") / 2.0**64 + 0.5
    positions = with_rank(keys, ["source"], ["key", "identity", "serial"]).select(
        "identity",
        "source",
        ((col("rank") - source_offset) / col("group_size")).alias("fraction"),
    )
    shard_sql = f"(rank - 1) * {num_shards} div group_size"
    first_rank_sql = (
        f"({shard_sql} * group_size + {num_shards - 1}) div {num_shards} + 1"
    )
    assignments = with_rank(staged(positions), [], ["fraction", "source"]).selectExpr(
        "identity", f"int({shard_sql}) AS shard", f"rank - ({first_rank_sql}) AS slot"
    )
    distinct_docs = keyed_docs.drop("source", "key").dropDuplicates(["identity"])
    return restore_columns(
        salted_join(staged(assignments), distinct_docs, ["identity"], "inner"),
        "shard",
        "slot",
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_part: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new ``path``, partitioned as ``shard=<n>/shard_part=<m>``.

    Reading a shard's parts in order yields its rows in slot order. Parts let multiple tasks write a large shard.
    """
    docs_with_part = sharded_docs.withColumn(
        "shard_part", expr(f"slot div {rows_per_part}")
    )
    partition_columns = ["shard", "shard_part"]
    docs_with_part.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, "slot"
    ).write.partitionBy(*partition_columns).parquet(path)
