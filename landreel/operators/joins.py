"""Skew-tolerant joins that keep partitions balanced when a single key accounts for many of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from landreel.runtime import (
    materialize,
    materialize_with_metrics,
    observed,
    spread,
    task_count,
)

BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 32
ROWS_PER_SALT = 500_000
# Only the most frequent keys are salted. Any other key has less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000


def _estimate_byte_size(value: Column, data_type: DataType) -> Column | int:
    """Build an expression that estimates the in-memory size of ``value`` in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value).cast("bigint"), lit(0)) + 8
    if isinstance(data_type, StructType):
        return sum(
            _estimate_byte_size(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        base_size = lit(8).cast("bigint")
        size = aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_byte_size(x, data_type.elementType),
        )
        return coalesce(size, base_size)
    return 8


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


@dataclass(frozen=True)
class Lookup:
    """The materialized smaller side of a join, with its row count and estimated size.

    It is broadcast if it fits within ``BROADCAST_BYTES``. Otherwise it uses a shuffle join with hot keys salted.
    """

    rows: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def of(
        cls, rows: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
    ) -> Self:
        """Materialize and measure ``rows``. Loops that self-join the lookup must pass ``staged`` as ``store``."""
        row_bytes = sum(
            _estimate_byte_size(col(field.name), field.dataType)
            for field in rows.schema
        )
        n_bytes = F.sum(lit(ROW_OVERHEAD_BYTES) + row_bytes)
        rows, observation = observed(rows, count=F.count("*"), n_bytes=n_bytes)
        materialized = store(rows)
        metrics = observation.get
        if not metrics["count"]:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins with it.
            return cls(materialized.limit(0), 0, 0)
        return cls(materialized, metrics["count"], metrics["n_bytes"])

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES

    def renamed(self, *names: str) -> Self:
        """Return this lookup with its columns renamed by position."""
        return replace(self, rows=self.rows.toDF(*names))

    def reduced(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a projection, filter or aggregation. Size statistics are reused, so it must not grow the data."""
        return replace(self, rows=transform(self.rows))

    def onto(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` with this lookup. ``how`` must be inner or one of the left join types."""
        keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return facts.join(broadcast(self.rows), keys, how)
        return salted_join(facts, self.rows, keys, how, self.count)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, with a single-use lookup of unknown size."""
    return Lookup.of(lookup).onto(facts, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, n_lookup: int = 0
) -> DataFrame:
    """Run a shuffle join that salts hot keys to distribute their fact rows across several partitions.

    Lookup rows for hot keys are replicated once per salt value. The salt is a hash of the fact row's
    values, which splits a key concentrated in one input partition, and its partition id, which splits
    duplicate rows. Both are stable across task retries. The partition count scales with the number of
    fact rows plus the ``n_lookup`` lookup rows, so no task sorts much more than a million rows.
    """
    # All non-hot keys are counted together under a null key.
    key_counts, metrics = materialize_with_metrics(
        facts.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .groupBy(when(col("_rows") > ROWS_PER_SALT, struct(*keys)).alias("_key"))
        .agg(F.sum("_rows").alias("_rows"))
        .orderBy(desc("_rows"))
        .limit(MAX_SALTED_KEYS + 1),
        count=F.count("_key"),
        n_facts=F.sum("_rows"),
    )
    total_rows = (metrics["n_facts"] or 0) + n_lookup
    n_tasks = task_count(facts.sparkSession, total_rows)

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if n_tasks > task_count(facts.sparkSession):
            left = spread(left, *on, work=total_rows)
            right = spread(right, *on, work=total_rows)
        return left.join(right, on, how)

    if not metrics["count"]:
        return shuffle_join(facts, lookup, keys)
    hot_key_salt_count = least(ceil(col("_rows") / ROWS_PER_SALT), lit(n_tasks))
    hot_keys = key_counts.filter("_key IS NOT NULL").select(
        "_key.*", hot_key_salt_count.alias("_salts")
    )

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(broadcast(hot_keys), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    hashable_columns = [
        field.name for field in facts.schema if _is_hashable(field.dataType)
    ]
    salt_count = coalesce("_salts", lit(1))
    salted_facts = add_salt(
        facts, pmod(xxhash64(spark_partition_id(), *hashable_columns), salt_count)
    )
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return shuffle_join(salted_facts, replicated_lookup, [*keys, "_salt"]).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left join on the shared ``keys`` columns using null-safe equality."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
