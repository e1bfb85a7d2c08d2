"""Streaming jobs for ratings: file ingestion, daily statistics per movie and incremental similarities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
)
from pyspark.sql.streaming import StreamingQuery

from landreel.operators.joins import lookup_join
from landreel.plans.similarity_store import SimilarityStore
from landreel.runtime import materialize_with_metrics, run_concurrently
from landreel.sources.ratings import parse_rating_lines, filter_valid_ratings
from landreel.storage.table import Delivery, Table, load_table
from landreel.streaming.batches import start_foreach_batch

LATE_AFTER_DAYS = 7

_DAILY_KEY = ["rating_day", "movie_id"]
_RATING_KEY = [*_DAILY_KEY, "user_id", "rated_at", "rating"]


def load_rating_stream(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``ratings`` and invalid lines to ``quarantine``."""

    def process_batch(batch_df: DataFrame, txn_id: Delivery) -> None:
        spark = batch_df.sparkSession
        parsed = parse_rating_lines(batch_df)
        run_concurrently(
            spark,
            lambda: Table(spark, f"{output}/ratings").append(parsed.sound, txn_id),
            lambda: Table(spark, f"{output}/quarantine").append(parsed.unsound, txn_id),
        )

    return start_foreach_batch(lines, process_batch, f"{output}/checkpoint", every)


def load_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``loaded`` and ``rejected`` line counts, distinct ``users`` and mean rating per ingested file."""
    loaded_df = load_table(spark, f"{output}/ratings").select(
        "file_name", "user_id", "rating"
    )
    rejected_df = load_table(spark, f"{output}/quarantine").select("file_name")
    return (
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("rating").alias("loaded"),
            count_if(isnull("rating")).alias("rejected"),
            count_distinct("user_id").alias("users"),
            avg("rating").alias("mean_rating"),
        )
    )


def track_similarities(
    ratings: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to the ``SimilarityStore`` in ``output``.

    Each rating is joined with its user's full history, so a watermark could never evict that state. It
    is kept in tables instead of the state store, so that a heavy user's join can be split across tasks.
    """

    def process_batch(batch_df: DataFrame, txn_id: Delivery) -> None:
        SimilarityStore(batch_df.sparkSession, output).add(batch_df, txn_id)

    return start_foreach_batch(ratings, process_batch, f"{output}/checkpoint", every)


def track_daily_ratings(
    ratings: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the count, mean and late count of deduplicated ratings per UTC day and movie in ``daily``.

    Rows can arrive arbitrarily late, so the rating history is kept in the ``seen`` table, sorted by day.
    Each batch recomputes only the affected (day, movie) groups.
    """

    def process_batch(batch_df: DataFrame, txn_id: Delivery) -> None:
        spark = batch_df.sparkSession
        seen_table = Table(spark, f"{output}/seen")
        daily_table = Table(spark, f"{output}/daily", key=_DAILY_KEY)
        deduplicated_df, date_range = materialize_with_metrics(
            _deduplicate_ratings(batch_df),
            first=F.min("rating_day"),
            last=F.max("rating_day"),
        )
        seen_table.append(deduplicated_df.sortWithinPartitions(*_DAILY_KEY), txn_id)
        if seen_table.version > 1:
            history_df = seen_table.read().filter(
                col("rating_day").between(date_range["first"], date_range["last"])
            )
            affected_keys = deduplicated_df.select(*_DAILY_KEY).distinct()
            deduplicated_df = _deduplicate_ratings(
                lookup_join(history_df, affected_keys, _DAILY_KEY, "left_semi")
            )
        daily_table.upsert(_aggregate_daily_stats(deduplicated_df), txn_id)

    rating_day = expr("date_from_unix_date(int(floor(unix_seconds(rated_at) / 86400)))")
    dated_df = (
        filter_valid_ratings(ratings)
        .filter("rated_at IS NOT NULL")
        .withColumn("rating_day", rating_day)
    )
    return start_foreach_batch(dated_df, process_batch, f"{output}/checkpoint", every)


def _deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(*_RATING_KEY).agg(F.min("loaded_on").alias("loaded_on"))


def _aggregate_daily_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(*_DAILY_KEY).agg(
        count("*").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        count_if(datediff("loaded_on", "rating_day") > LATE_AFTER_DAYS).alias("n_late"),
    )
