"""Resample sources to match target mixture weights.

Each source's token budget is split into full epochs and a remainder. Its documents are ordered by a
seeded hash, and a running total of their sizes locates the cutoff where the remainder is exhausted.
Only keys and sizes are sorted; each document's allocation is then derived from its source's cutoff.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    split,
    try_divide,
    when,
    xxhash64,
)

from landreel.functions.numbers import is_finite
from landreel.llm.columns import (
    WHITESPACE_CHARS,
    named,
    null_safe_key,
    restore_columns,
    set_aside,
)
from landreel.operators.joins import Lookup, lookup_join
from landreel.operators.ranking import with_running_totals, with_rank
from landreel.runtime import materialize_with_metrics, staged


def assign_round_robin_weights(
    docs: DataFrame, max_weight: int = 3, *, source_column: str = "source"
) -> DataFrame:
    """Assign weights 1 to ``max_weight`` round-robin to the sources, ordered by name with nulls last."""
    sources = staged(docs.select(named(source_column).alias("source")).distinct())
    ranked = with_rank(sources, [], [asc_nulls_last("source")])
    return ranked.selectExpr("source", f"(rank - 1) % {max_weight} + 1 AS weight")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    *,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Add the per-source ``source_size`` and ``target``, and the tokens ``taken`` from each document.

    ``weights`` has ``source`` and ``weight`` columns. ``budget`` tokens (by default the corpus total)
    are allocated to the sources by weight. Each target is capped at ``max_epochs`` times its source's
    size, and the excess is redistributed. Each source contributes exactly its rounded target, so at most
    one of its documents is truncated. The result depends on the seed but not on input row order.

    Null sources and ids are treated as regular values. Null or negative sizes count as 0. A source
    without a positive, finite weight contributes nothing, and multiple weights for a source are summed.
    Rows with the same source, id and size get the same allocation; if the cutoff falls on them, the
    remainder is split evenly and rounded down.
    """
    size = greatest(named(size_column).cast("bigint"), lit(0))
    keyed_docs = set_aside(
        docs,
        ["source_size", "target", "taken"],
        source=null_safe_key(named(source_column)),
        key=xxhash64(lit(seed), named(id_column)),
        size=size,
    )
    doc_groups = staged(
        keyed_docs.groupBy("source", "key", "size").agg(
            count("*").alias("copies"), F.sum("size").alias("tokens")
        )
    )
    targets = Lookup.of(
        _compute_source_targets(doc_groups, weights, budget, max_epochs)
    )
    sampling_plan = targets.rows.join(
        _compute_epoch_cutoffs(doc_groups, targets), "source", "left"
    )
    last_epoch_sql = "CASE WHEN struct(key, size) < cut THEN size WHEN struct(key, size) = cut THEN part ELSE 0 END"
    sampled_tokens = expr(f"coalesce(epochs, 0) * size + {last_epoch_sql}")
    return restore_columns(
        lookup_join(keyed_docs, sampling_plan, "source"),
        "source_size",
        "target",
        taken=sampled_tokens,
    )


def _compute_source_targets(
    doc_groups: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` by water-filling.

    Sources reach their caps in ascending order of cap / weight. Capping a prefix of them and allocating
    the remaining budget to the rest gives a candidate tokens-per-weight rate; the maximum is the solution.
    """
    keyed_weights = weights.select(
        null_safe_key(col("source")).alias("source"), col("weight").cast("double")
    )
    source_weights = (
        keyed_weights.filter(is_finite("weight") & (col("weight") > 0))
        .groupBy("source")
        .sum("weight")
    )
    sources, metrics = materialize_with_metrics(
        doc_groups.groupBy("source")
        .agg(F.sum("tokens").alias("source_size"))
        .join(source_weights.toDF("source", "weight"), "source", "left")
        .withColumn("cap", col("source_size") * max_epochs),
        tokens=F.sum("source_size"),
    )
    budget = (metrics["tokens"] or 0) if budget is None else budget
    running_totals = with_running_totals(
        sources.filter("weight > 0"),
        [],
        [expr("cap / weight"), "source"],
        ["cap", "weight"],
    )
    tokens_per_weight = try_divide(
        budget - expr("cap_so_far - cap"), expr("weight_total - weight_so_far + weight")
    )
    uncapped_target = coalesce(
        col("weight") * running_totals.agg(F.max(tokens_per_weight)).first()[0],
        lit(0.0),
    )
    return sources.select(
        "source", "source_size", least(uncapped_target, col("cap")).alias("target")
    )


def _compute_epoch_cutoffs(doc_groups: DataFrame, targets: Lookup) -> DataFrame:
    """Compute the number of full ``epochs`` and the last epoch's cutoff for each non-empty source.

    ``cut`` is the sort key of the cutoff document, and ``part`` is the number of tokens sampled from it.
    """
    running_totals = targets.onto(
        with_running_totals(doc_groups, ["source"], ["key", "size"], ["tokens"]),
        "source",
    )
    target_sql = "bigint(round(target))"
    remainder_sql = f"try_mod({target_sql}, source_size) - (tokens_so_far - tokens)"
    return running_totals.filter(
        f"{remainder_sql} BETWEEN 0 AND tokens - 1"
    ).selectExpr(
        "source",
        f"{target_sql} div source_size AS epochs",
        "struct(key, size) AS cut",
        f"({remainder_sql}) div copies AS part",
    )


def repeat_documents(
    mixed_docs: DataFrame, *, text_column: str = "text", size_column: str = "size"
) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per document and ``epoch``.

    Sizes must be word counts. A partially sampled document is truncated after its last sampled word.
    Documents with no sampled tokens, including empty ones, are dropped.
    """
    epoch_rows = set_aside(
        mixed_docs.filter("taken > 0"),
        ["epoch", text_column],
        text=named(text_column),
        size=named(size_column),
        taken=col("taken"),
    ).withColumn("epoch", expr("explode(sequence(0, int((taken - 1) div size)))"))
    remaining_words = expr("taken - epoch * size")
    text = col("text")
    sampled_text = when(remaining_words >= col("size"), text).otherwise(
        _truncate_to_words(text, remaining_words.cast("int"))
    )
    repeated_docs = restore_columns(epoch_rows, "epoch", **{text_column: sampled_text})
    return repeated_docs.select(*map(named, mixed_docs.drop("epoch").columns), "epoch")


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    word_end = lit(f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
    return array_join(F.slice(split(text, word_end, num_words + 1), 1, num_words), "")
