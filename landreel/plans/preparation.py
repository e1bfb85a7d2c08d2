"""Jobs that split, index, encode and scale land observations, and save the fitted parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landreel.functions.holdout import Holdout
from landreel.operators.modelling.features import (
    FeatureSpace,
    category_index,
    with_category_indices,
)
from landreel.operators.modelling.roles import Roles, get_training_rows
from landreel.storage.models import save_feature_space
from landreel.storage.table import save_table


def write_split(
    df: DataFrame, output: str, key: str = "cell_id", holdout: Holdout = Holdout()
) -> DataFrame:
    """Write all rows and columns to ``observations``, partitioned by ``split``."""
    split_df = df.withColumn("split", holdout.split(key))
    return save_table(split_df, f"{output}/observations", partition_by=["split"])


def write_category_indices(
    df: DataFrame, output: str, columns: Sequence[str]
) -> DataFrame:
    """Write the frequency-ordered category ``mapping`` and the indexed ``observations``; return the mapping."""
    mapping = save_table(category_index(df, columns), f"{output}/mapping")
    save_table(with_category_indices(df, mapping, columns), f"{output}/observations")
    return mapping


def prepare_examples(
    df: DataFrame, output: str, roles: Roles = Roles(), holdout: Holdout = Holdout()
) -> tuple[DataFrame, FeatureSpace]:
    """Fit a feature space on the training split, save it to ``preparation`` and return it with the valid examples."""
    examples = roles.examples(df, holdout)
    feature_space = FeatureSpace.fit(get_training_rows(examples), roles)
    save_feature_space(df.sparkSession, feature_space, f"{output}/preparation")
    return examples, feature_space


def write_feature_vectors(
    df: DataFrame, output: str, roles: Roles = Roles(), holdout: Holdout = Holdout()
) -> DataFrame:
    """Write the key, ``split``, ``label`` and unscaled ``features`` of each example to ``vectors``.

    The feature names are stored in the column's MLlib metadata.
    """
    examples, feature_space = prepare_examples(df, output, roles, holdout)
    label = col(roles.target).cast("int").alias("label")
    return save_table(
        examples.select(roles.key, "split", label, feature_space.vector()),
        f"{output}/vectors",
    )
