"""Column roles (covariates, target and split key) for modelling an observation table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from landreel.functions.holdout import TEST, TRAIN, Holdout
from landreel.functions.numbers import is_finite

DEFAULT_MEASURES = ("slope", "roads_dist", "developped_dist")
UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class Roles:
    """Model column roles, defaulting to the land-change model. ``key`` determines a row's train/test split."""

    covariates: tuple[str, ...] = ("land_cover", *DEFAULT_MEASURES)
    categorical: tuple[str, ...] = ("land_cover",)
    target: str = "change"
    key: str = "cell_id"

    def __post_init__(self) -> None:
        if unknown_columns := set(self.categorical) - set(self.covariates):
            raise ValueError(
                f"Categorical columns must be covariates too: {sorted(unknown_columns)}."
            )
        if self.target in self.covariates:
            raise ValueError(f"The target {self.target} cannot be its own covariate.")

    @property
    def continuous(self) -> tuple[str, ...]:
        """The non-categorical covariates, in their original order."""
        return tuple(name for name in self.covariates if name not in self.categorical)

    def is_complete(self) -> Column:
        """True for rows that can be scored: categorical covariates are non-null and continuous ones are finite."""
        condition = is_finite(*self.continuous)
        for name in self.categorical:
            condition &= col(name).isNotNull()
        return condition

    def is_labelled(self) -> Column:
        """True for rows whose target is 0 or 1."""
        return col(self.target).isin(0, 1)

    def select(self, df: DataFrame) -> DataFrame:
        """Select the key, covariate and target columns."""
        return df.select(*dict.fromkeys([self.key, *self.covariates, self.target]))

    def examples(self, df: DataFrame, holdout: Holdout = Holdout()) -> DataFrame:
        """Return the model columns and a ``split`` column for complete rows with a 0/1 target."""
        valid_df = self.select(df.filter(self.is_complete() & self.is_labelled()))
        return valid_df.withColumn("split", holdout.split(self.key))


def get_training_rows(examples: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return examples.filter(col("split") == TRAIN)


def get_test_rows(examples: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return examples.filter(col("split") == TEST)
