"""Streaming jobs for observation lines: a running class profile and scoring with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landreel.operators.modelling.roles import Roles
from landreel.operators.profiling import class_means, with_class_shares
from landreel.runtime import materialize, run_concurrently
from landreel.sources.observations import STATUS_HEADER, parse_observation_lines
from landreel.storage.models import load_linear_model
from landreel.storage.table import Delivery, Table, load_table
from landreel.streaming.batches import start_foreach_batch


def track_class_profile(
    lines: DataFrame, output: str, roles: Roles = Roles(), every: str | None = None
) -> list[StreamingQuery]:
    """Maintain per-class counts and feature means in ``classes``, and append invalid lines to ``quarantine``.

    Running sums are kept in Spark's state store, and each batch upserts only the classes that changed.
    """

    def upsert_classes(batch_df: DataFrame, txn_id: Delivery) -> None:
        table = Table(batch_df.sparkSession, f"{output}/classes", key=[roles.target])
        # A stateful batch must be computed in full, even if it is a replay that the table will skip.
        table.upsert(materialize(batch_df), txn_id)

    def quarantine_invalid(invalid_df: DataFrame, txn_id: Delivery) -> None:
        Table(invalid_df.sparkSession, f"{output}/quarantine").append(
            invalid_df, txn_id
        )

    parsed = parse_observation_lines(lines)
    class_stats_df = class_means(parsed.sound, roles.target, roles.continuous)
    return [
        start_foreach_batch(
            class_stats_df,
            upsert_classes,
            f"{output}/checkpoint/classes",
            every,
            "update",
        ),
        start_foreach_batch(
            parsed.rejected(STATUS_HEADER),
            quarantine_invalid,
            f"{output}/checkpoint/quarantine",
            every,
        ),
    ]


def current_class_profile(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest profile written by ``track_class_profile``, with each class's share of the total."""
    return with_class_shares(load_table(spark, f"{output}/classes"))


def score_observation_stream(
    lines: DataFrame,
    model_path: str,
    output: str,
    roles: Roles = Roles(),
    every: str | None = None,
) -> StreamingQuery:
    """Append predicted probabilities to ``scores``, and invalid or incomplete lines to ``unscored``."""
    model = load_linear_model(lines.sparkSession, model_path)
    probability = model.probability().alias("probability")

    def process_batch(batch_df: DataFrame, txn_id: Delivery) -> None:
        spark = batch_df.sparkSession
        parsed = parse_observation_lines(batch_df).requiring(
            roles.is_complete(), "incomplete"
        )
        scores_df = parsed.sound.select("line_no", "file_name", roles.key, probability)
        run_concurrently(
            spark,
            lambda: Table(spark, f"{output}/scores").append(scores_df, txn_id),
            lambda: Table(spark, f"{output}/unscored").append(
                parsed.rejected(STATUS_HEADER), txn_id
            ),
        )

    return start_foreach_batch(lines, process_batch, f"{output}/checkpoint", every)
