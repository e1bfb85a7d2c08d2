"""Deterministic train/test split based on a seeded hash of each row's key."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, md5, when

TRAIN = "train"
TEST = "test"


@dataclass(frozen=True)
class Holdout:
    """Assigns a row to the test set if the MD5 of ``<key>:<seed>`` is in the lowest ``share`` of the hash range.

    Unlike ``randomSplit``, the result is stable across partitionings and task retries, and
    duplicate rows always fall in the same split.
    """

    share: float = 0.3
    seed: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError(
                f"The hold-out share must lie between 0 and 1, not {self.share}."
            )

    def is_test(self, *key_columns: str) -> Column:
        """Return true for rows in the test set."""
        threshold = int(self.share * 2**32 + 0.5)
        if threshold == 2**32:
            return lit(True)
        key_parts = [col(name).cast("string") for name in key_columns]
        return md5(concat_ws(":", *key_parts, lit(str(self.seed)))) < f"{threshold:08x}"

    def split(self, *key_columns: str) -> Column:
        """Return ``'test'`` for held-out rows and ``'train'`` otherwise."""
        return when(self.is_test(*key_columns), TEST).otherwise(TRAIN)
