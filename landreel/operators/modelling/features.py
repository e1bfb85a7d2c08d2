"""Feature preprocessing: category indexing, one-hot encoding, scaling and vector assembly.

A single aggregation collects the statistics that an indexer, an encoder and both scalers would each
need a separate scan for. The fitted transforms are plain column expressions, so they work on batch and
streaming DataFrames, and they serialise to one small JSON document.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, desc, expr, get, lit, posexplode

from landreel.operators.joins import Lookup
from landreel.operators.modelling.roles import Roles
from landreel.operators.profiling import value_counts
from landreel.operators.ranking import with_rank

MAX_SUMMARIES = 100_000
# The split key used when the rows are not divided into folds or groups.
ALL_ROWS_PART = "all"


@dataclass(frozen=True)
class Feature:
    """A numeric feature or the one-hot indicator of a ``category``, with its training statistics."""

    column: str
    category: int | str | None
    mean: float
    deviation: float
    minimum: float
    maximum: float

    @property
    def name(self) -> str:
        """The feature name, e.g. ``slope`` for a numeric feature or ``land_cover=41`` for an indicator."""
        return (
            self.column if self.category is None else f"{self.column}={self.category}"
        )

    def raw(self) -> Column:
        """Return the unscaled value."""
        value = col(self.column)
        return (value if self.category is None else value == self.category).cast(
            "double"
        )

    def standard_scaled(self) -> Column:
        """Divide by the sample standard deviation, without centring. A constant feature becomes 0."""
        return self.raw() / self.deviation if self.deviation else lit(0.0)

    def minmax_scaled(self) -> Column:
        """Scale the training range to [0, 1], without clipping. A constant feature becomes 0.5."""
        value_range = self.maximum - self.minimum
        return (self.raw() - self.minimum) / value_range if value_range else lit(0.5)


@dataclass(frozen=True)
class FeatureSpace:
    """The fitted features: numeric ones first, then each column's one-hot indicators by descending frequency.

    The least frequent category of each column is dropped. Categories unseen in training have no indicator.
    """

    features: tuple[Feature, ...]
    target: Feature
    n_rows: int

    @classmethod
    def fit(cls, train: DataFrame, roles: Roles, weight: str | None = None) -> Self:
        """Fit on rows with no missing values. ``weight`` optionally names a frequency weight column."""
        return cls.pool(
            collect_moments(train, roles, lit(ALL_ROWS_PART), weight)[ALL_ROWS_PART],
            roles,
        )

    @classmethod
    def pool(cls, summaries: Sequence[Row], roles: Roles) -> Self:
        """Build a feature space by pooling any subset of the summaries from ``collect_moments``."""
        features = [
            _build_numeric_feature(summaries, name) for name in roles.continuous
        ]
        for name in roles.categorical:
            features += _build_one_hot_features(summaries, name)
        return cls(
            tuple(features),
            _build_numeric_feature(summaries, roles.target),
            sum(s["_n"] for s in summaries),
        )

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Self:
        """Deserialise the output of ``to_document``."""
        features = tuple(Feature(**feature) for feature in document["features"])
        return cls(features, Feature(**document["target"]), document["n_rows"])

    def to_document(self) -> dict[str, Any]:
        """Return the fitted state as a JSON-serialisable dict."""
        return asdict(self)

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [feature.name for feature in self.features]

    @property
    def columns(self) -> list[str]:
        """The distinct source columns of the features and the target."""
        return list(
            dict.fromkeys(feature.column for feature in (*self.features, self.target))
        )

    def without(self, covariate: str) -> Self:
        """Return a copy without the given numeric feature, or without all indicators of a categorical column."""
        return replace(
            self, features=tuple(f for f in self.features if f.column != covariate)
        )

    def vector(self, values: Iterable[Column] | None = None) -> Column:
        """Assemble an MLlib ``features`` vector with named attributes. ``values`` defaults to the raw features."""
        values = (
            [feature.raw() for feature in self.features]
            if values is None
            else list(values)
        )
        attributes = [{"idx": i, "name": name} for i, name in enumerate(self.names)]
        metadata = {
            "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(attributes)}
        }
        return array_to_vector(array(*values)).alias("features", metadata=metadata)

    def weighted_sum_sql(self, weights: Sequence[float]) -> str:
        """Build SQL for the weighted sum of the raw features, with one CASE per categorical column."""
        terms, when_clauses = [], defaultdict(list)
        for feature, weight in zip(self.features, weights, strict=True):
            if weight and feature.category is None:
                terms.append(f"`{feature.column}` * {weight!r}D")
            elif weight:
                when_clauses[feature.column].append(
                    f"WHEN {_sql_literal(feature.category)} THEN {weight!r}D"
                )
        terms += [
            f"CASE `{column}` {' '.join(cases)} ELSE 0D END"
            for column, cases in when_clauses.items()
        ]
        return " + ".join(terms) or "0D"


def _sql_literal(category: int | str) -> str:
    """Format a category as a SQL literal. Strings come from the data, so they are hex-encoded to avoid escaping."""
    return (
        f"string(X'{category.encode().hex()}')"
        if isinstance(category, str)
        else repr(category)
    )


def collect_moments(
    df: DataFrame, roles: Roles, split_col: Column, weight: str | None = None
) -> defaultdict[Any, list[Row]]:
    """Collect the moments of the numeric features and target per category combination, keyed by ``split_col``."""
    row_weight = "1L" if weight is None else f"`{weight}`"

    def aggregate_moments(name: str) -> Column:
        value = f"double(`{name}`)"
        mean = f"sum({row_weight} * {value}) / sum({row_weight})"
        weighted_variance = f"greatest(sum({row_weight} * {value} * {value}) / sum({row_weight}) - pow({mean}, 2), 0)"
        variance = f"var_pop({value})" if weight is None else weighted_variance
        return expr(
            f"array({mean}, {variance}, min({value}), max({value})) AS `{name}`"
        )

    summaries = (
        df.groupBy(split_col.alias("_part"), *roles.categorical)
        .agg(
            expr(f"sum({row_weight}) AS _n"),
            *map(aggregate_moments, (*roles.continuous, roles.target)),
        )
        .take(MAX_SUMMARIES + 1)
    )
    if len(summaries) > MAX_SUMMARIES:
        raise ValueError(
            f"{roles.categorical} have too many values to be encoded one-hot."
        )
    summaries_by_split = defaultdict(list)
    for summary in summaries:
        summaries_by_split[summary["_part"]].append(summary)
    return summaries_by_split


def _build_numeric_feature(summaries: Sequence[Row], name: str) -> Feature:
    if not summaries:
        return Feature(name, None, 0.0, 0.0, 0.0, 0.0)
    counts = [summary["_n"] for summary in summaries]
    means, variances, minima, maxima = zip(
        *(summary[name] for summary in summaries), strict=True
    )
    minimum = min(minima)
    maximum = max(maxima)
    total = sum(counts)
    if minimum == maximum:
        return Feature(name, None, minimum, 0.0, minimum, maximum)
    mean = math.sumprod(counts, means) / total
    sum_sq_dev = math.sumprod(counts, variances) + math.sumprod(
        counts, [(m - mean) ** 2 for m in means]
    )
    return Feature(
        name, None, mean, math.sqrt(sum_sq_dev / (total - 1)), minimum, maximum
    )


def _build_one_hot_features(summaries: Sequence[Row], name: str) -> list[Feature]:
    counts = Counter()
    for summary in summaries:
        counts[summary[name]] += summary["_n"]
    total = counts.total()
    sorted_counts = sorted(counts.items(), key=lambda entry: (-entry[1], str(entry[0])))
    return [
        Feature(
            name,
            category,
            n / total,
            math.sqrt(n * (total - n) / total / (total - 1)),
            0.0,
            1.0,
        )
        for category, n in sorted_counts[:-1]
    ]


def standard_scale(df: DataFrame, space: FeatureSpace, roles: Roles) -> DataFrame:
    """Add ``<covariate>_scaled`` columns. For a categorical column, this is the row's active indicator, scaled."""
    scaled_cols = {
        f"{f.column}_scaled": f.standard_scaled()
        for f in space.features
        if f.category is None
    }
    for name in roles.categorical:
        weights = [1 / f.deviation if f.column == name else 0.0 for f in space.features]
        scaled_cols[f"{name}_scaled"] = expr(space.weighted_sum_sql(weights))
    return df.withColumns(scaled_cols)


def minmax_scale(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add a min-max scaled ``<column>_scaled`` for each numeric feature.

    If the training set was empty, the range is undefined and no rows are returned.
    """
    scaled_cols = {
        f"{f.column}_scaled": f.minmax_scaled()
        for f in space.features
        if f.category is None
    }
    return df.filter(lit(space.n_rows > 0)).withColumns(scaled_cols)


def explode_feature_vectors(vectors_df: DataFrame, n_numeric: int) -> DataFrame:
    """Explode ``features`` into ``slot``, ``term``, ``value`` and ``width``, omitting indicators that are 0."""
    names = [
        attr["name"]
        for attr in vectors_df.schema["features"].metadata["ml_attr"]["attrs"][
            "numeric"
        ]
    ]
    return (
        vectors_df.select(
            "*", posexplode(vector_to_array("features")).alias("slot", "value")
        )
        .filter(f"slot < {n_numeric} OR value != 0")
        .withColumns({"term": get(lit(names), "slot"), "width": lit(len(names))})
        .drop("features")
    )


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null values from 0 by descending frequency, breaking ties lexicographically.

    The mapping stays a DataFrame, so it scales to high-cardinality columns.
    """
    counts_df = value_counts(df, columns).filter("value IS NOT NULL")
    ranked_df = with_rank(counts_df, ["column_name"], [desc("n_rows"), "value"])
    return ranked_df.selectExpr(
        "column_name", "value", "n_rows", "int(rank - 1) AS category_index"
    )


def with_category_indices(
    df: DataFrame, mapping_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_index`` from a ``category_index`` mapping. Null and unseen values map to null."""
    index_lookup = Lookup.of(
        mapping_df.select("column_name", "value", "category_index")
    )
    output_cols = [*df.columns, *[f"{name}_index" for name in columns]]
    for name in columns:
        join_keys = {"_column": lit(name), "_value": col(name).cast("string")}
        df = index_lookup.renamed(*join_keys, f"{name}_index").onto(
            df.withColumns(join_keys), list(join_keys), "left"
        )
    return df.select(*output_cols)
