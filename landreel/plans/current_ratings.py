"""A table of the current rating per user and movie, updated by upserting incoming batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, unix_seconds

from landreel.runtime import staged, run_concurrently
from landreel.sources.ratings import parse_rating_lines, filter_valid_ratings
from landreel.storage.table import Delivery, Table

_MERGE_KEY = ["user_id", "movie_id"]
# Structs compare field by field: prefer the later timestamp (nulls lowest), then incoming rows, then the higher rating.
_PRECEDENCE = "struct(rated_second, source = 'delivered' AS delivered, rating)"


def _deduplicate_ratings(ratings: DataFrame, source: str) -> DataFrame:
    latest = ratings.groupBy(*_MERGE_KEY).agg(
        expr("max(struct(rated_second, rating)) AS best")
    )
    return latest.select(
        *_MERGE_KEY, "best.rating", "best.rated_second", lit(source).alias("source")
    )


class CurrentRatings:
    """Maintains the ``ratings`` and ``quarantine`` tables in a folder. Batches can be merged in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/ratings", key=_MERGE_KEY)
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def start_from(self, history: DataFrame) -> None:
        """Initialise the table from historical ratings, unless it already exists."""
        if not self.table.exists():
            valid_ratings = filter_valid_ratings(history).withColumn(
                "rated_second", unix_seconds("rated_at")
            )
            self.table.replace(_deduplicate_ratings(valid_ratings, "stored"))

    def merge(self, lines: DataFrame, batch_name: str) -> None:
        """Upsert a named batch of rating lines, inserting new keys and updating outdated rows.

        Only the table parts containing those keys are touched. A failed merge leaves the table unchanged.
        """
        txn_id = Delivery(batch_name)
        parsed = parse_rating_lines(lines)
        updates = _deduplicate_ratings(parsed.sound, "delivered")
        if self.table.exists():
            updates = staged(updates)
            existing = self.table.around(updates).selectExpr(
                *_MERGE_KEY, f"{_PRECEDENCE} AS held"
            )
            updates = (
                updates.join(existing, _MERGE_KEY, "left")
                .filter(f"held IS NULL OR {_PRECEDENCE} > held")
                .drop("held")
            )
        run_concurrently(
            lines.sparkSession,
            lambda: self.table.upsert(updates, txn_id),
            lambda: self.quarantine.append(parsed.unsound, txn_id),
        )
