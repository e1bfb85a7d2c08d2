"""N-gram Jaccard similarity self-join and near-duplicate removal.

Exact duplicates are first collapsed into one *node*. Nodes that share a MinHash band go into the same
LSH bucket. Each bucket is split into bounded-size blocks, and each pair of blocks forms a *tile* that
fits in one task, so buckets never need to be truncated or collected. Tiles are processed in two passes:
one prunes candidates using only signatures, and one verifies the remaining candidates using their texts.
Pairs are stored as arrays within a tile's rows.

A large group of near-duplicates would still take quadratic work. However, Jaccard distance is a metric,
so all texts within half the maximum distance of a pivot are linked to each other. Such a *clique* is found
with one comparison per member, and its links are counted without being materialized.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_schema

from landreel.llm import tiles
from landreel.llm.batches import apply_in_batches, rebatch_by_group
from landreel.llm.columns import (
    digest,
    named,
    restore_columns,
    set_aside,
    text_or_empty,
)
from landreel.llm.minhash import SIGNATURE_DTYPE, SimilarityConfig
from landreel.llm.tiles import TILE_KEYS
from landreel.operators.graph.components import connected_components
from landreel.operators.joins import Lookup, lookup_join
from landreel.runtime import spread, staged

# Prevents floating-point error from adding a text that is just outside a clique's radius.
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class BlockConfig:
    """Approximate size limits for one block of a bucket. These bound memory use and do not affect results."""

    texts: int = 512
    text_bytes: int = 1 << 20

    @property
    def load(self) -> str:
        """SQL expression for how much of a block's ``text_bytes`` budget a text of ``size`` bytes uses."""
        return f"least(greatest(size, {max(self.text_bytes // self.texts, 1)}), {self.text_bytes})"


class JaccardJoin:
    """Similarity self-join that links near-duplicate documents, with several output formats.

    Every link is verified on the exact shingles, so there are no false positives; ``similarity`` bounds
    the false negative probability. Null, empty and blank texts are all linked to each other. Duplicate
    rows count as separate documents. IDs need not be unique, and null IDs sort last.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        blocks: BlockConfig = BlockConfig(),
    ):
        text = text_or_empty(text_column)
        self._keyed = partial(
            set_aside, docs, id=named(id_column), text=text, text_key=digest(text)
        )
        self._similarity = similarity
        self._blocks = blocks
        self._nodes = staged(self._different_texts())
        self._entries = staged(self._bucket_entries())

    def pairs(self) -> DataFrame:
        """Return ``first_id``, ``second_id`` and ``jaccard`` for each linked pair of distinct texts.

        Each text is represented by its smallest ID; use ``copies`` to map it back to its documents.
        """
        links_df = staged(self._links(self._no_cliques()))
        id_lookup = Lookup.of(
            self._nodes.join(links_df, "node", "left_semi").select("node", "id")
        )
        pairs_df = links_df.select(
            "node", inline(arrays_zip("partners", "jaccards"))
        ).toDF("a", "b", "jaccard")
        pairs_df = id_lookup.renamed("b", "b_id").onto(
            id_lookup.renamed("a", "a_id").onto(pairs_df, "a"), "b"
        )
        sorted_ids = array_sort(array("a_id", "b_id"))
        return pairs_df.select(
            sorted_ids[0].alias("first_id"), sorted_ids[1].alias("second_id"), "jaccard"
        )

    def copies(self) -> DataFrame:
        """Return the documents with ``copy_of``, the smallest ID among documents with identical text."""
        duplicates_df = self._nodes.where("copies > 1").selectExpr(
            "text_key", "id AS copy_of"
        )
        joined_df = lookup_join(
            self._keyed(["copy_of"]).drop("text"), duplicates_df, "text_key", "left"
        )
        return restore_columns(joined_df, copy_of=coalesce("copy_of", "id"))

    def classes(self) -> DataFrame:
        """Return the documents with ``class_id`` (the smallest ID in the connected component), ``n_links``
        (the number of other directly linked documents) and ``class_size`` (the documents in the component).
        """
        keyed_df = self._keyed(["class_id", "n_links", "class_size"]).drop("text")
        return restore_columns(
            self._members.onto(keyed_df, "text_key", "left"),
            class_id=coalesce("class_id", "id"),
            n_links=coalesce("n_links", lit(0)),
            class_size=coalesce("class_size", lit(1)),
        )

    def deduplicated(self) -> DataFrame:
        """Keep the document with the smallest ID in each class, breaking ties by smallest digest."""
        keyed_df = self._keyed([]).drop("text")
        member_lookup = self._members
        canonical_df = (
            member_lookup.reduced(lambda df: df.where("leads"))
            .onto(keyed_df, "text_key")
            .where("id <=> class_id")
        )
        singletons_df = member_lookup.onto(keyed_df, "text_key", "left_anti")
        return restore_columns(singletons_df).union(
            restore_columns(canonical_df.dropDuplicates(["text_key"]))
        )

    @cached_property
    def _members(self) -> Lookup:
        """Lookup with one row per distinct text that belongs to a multi-document class."""
        cliques_df = self._cliques()
        clique_sizes_df = cliques_df.groupBy("clique").agg(
            F.sum("copies").alias("rows")
        )
        intra_clique_df = lookup_join(cliques_df, clique_sizes_df, "clique").selectExpr(
            "node", "clique", "rows - copies"
        )
        inter_clique_df = self._links(cliques_df).select("node", "root", "linked_rows")
        links_df = staged(
            inter_clique_df.union(intra_clique_df).where("linked_rows > 0")
        )

        components_df = connected_components(
            links_df.selectExpr("node AS source", "root AS target").distinct()
        )
        degrees_df = links_df.groupBy("node").agg(
            F.sum("linked_rows").alias("linked_rows")
        )
        members_df = staged(
            self._nodes.join(degrees_df.join(components_df, "node"), "node", "left")
            .where("copies > 1 OR linked_rows > 0")
            .selectExpr(
                "text_key",
                "id",
                "copies",
                "coalesce(component, node) AS component",
                "copies - 1 + coalesce(linked_rows, 0) AS n_links",
            )
        )
        classes_df = members_df.groupBy("component").agg(
            expr("min(struct(id IS NULL AS unnamed, id, text_key)) AS leader"),
            F.sum("copies").alias("class_size"),
        )
        return Lookup.of(
            lookup_join(members_df, classes_df, "component").selectExpr(
                "text_key",
                "leader.id AS class_id",
                "n_links",
                "class_size",
                "text_key = leader.text_key AS leads",
            )
        )

    def _different_texts(self) -> DataFrame:
        """Return one node per distinct text. Computing duplicate signatures is cheaper than shuffling all texts."""
        signature = apply_in_batches(self._similarity.signatures, col("text"), "binary")
        return (
            self._keyed([])
            .withColumns({"signature": signature, "size": octet_length("text")})
            .groupBy("text_key", "signature", "size")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )

    def _bucket_entries(self) -> DataFrame:
        """Return one row per node and bucket, excluding single-node buckets. ``crowd`` is the bucket's total load."""
        band_bytes = self._similarity.band_values * SIGNATURE_DTYPE.itemsize
        band_index = explode(lit(list(range(self._similarity.bands))))
        entries_df = self._nodes.withColumn("band", band_index).selectExpr(
            "node",
            "band",
            f"{self._blocks.load} AS load",
            f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        )
        bucket_stats_df = entries_df.groupBy("bucket").agg(
            count("*").alias("texts"), F.sum("load").alias("crowd")
        )
        return lookup_join(
            entries_df, bucket_stats_df.where("texts > 1").drop("texts"), "bucket"
        )

    def _with_texts(self, nodes_df: DataFrame) -> DataFrame:
        """Add ``copies`` and ``text`` to ``nodes_df``, which must be unique on ``node``."""
        node_keys_df = self._nodes.select("node", "text_key", "copies").join(
            nodes_df, "node"
        )
        return (
            lookup_join(
                self._keyed([]).select("text_key", "text"), node_keys_df, "text_key"
            )
            .drop("text_key")
            .distinct()
        )

    def _cliques(self) -> DataFrame:
        """Return the nodes within the clique radius of their pivot, with ``copies`` and the pivot as ``clique``.

        This only pays off for buckets that span multiple blocks. The pivot is the member with the highest
        total load across those buckets, since it is closest to the text the near-duplicates derive from.
        """
        similarity = self._similarity
        oversized_df = self._entries.where(col("crowd") > self._blocks.text_bytes)
        if oversized_df.isEmpty():
            return self._no_cliques()
        centrality_df = oversized_df.join(
            oversized_df.groupBy("node").agg(F.sum("crowd").alias("centrality")), "node"
        )
        bucket_pivots_df = centrality_df.groupBy("bucket").agg(
            expr("max(struct(centrality, node)) AS offer")
        )
        assignments_df = (
            lookup_join(oversized_df, bucket_pivots_df, "bucket")
            .groupBy("node")
            .agg(expr("max(offer).node AS clique"))
        )
        texts_df = staged(self._with_texts(assignments_df))
        pivots_df = texts_df.selectExpr("node AS clique", "text AS pivot").join(
            texts_df.select("clique").distinct(), "clique"
        )
        jaccard_udf = arrow_udf(
            lambda text, pivot: tiles.compute_pivot_jaccards(text, pivot, similarity),
            "double",
        )
        is_near_pivot = (
            jaccard_udf("text", "pivot")
            > (1 + similarity.threshold) / 2 + _ROUNDING_MARGIN
        )
        return staged(
            lookup_join(texts_df, pivots_df, "clique")
            .where(is_near_pivot)
            .select("node", "clique", "copies")
        )

    def _no_cliques(self) -> DataFrame:
        return self._nodes.selectExpr("node", "node AS clique", "copies").limit(0)

    def _links(self, cliques_df: DataFrame) -> DataFrame:
        """Return the verified links from ``tiles.verify``, excluding pairs within the same clique."""
        candidates_df = staged(
            self._in_tiles(
                self._tile_rows(cliques_df),
                ["side"],
                tiles.prune,
                tiles.CANDIDATES_SCHEMA,
            )
        )
        texts_df = self._with_texts(candidates_df.select("node").distinct())
        return self._in_tiles(
            candidates_df.join(texts_df, "node"),
            ["node"],
            tiles.verify,
            tiles.LINKS_SCHEMA,
        )

    def _tile_rows(self, cliques_df: DataFrame) -> DataFrame:
        """Return one row per node and tile, including the node's signature.

        A bucket's largest clique gets dedicated blocks, numbered after the ``outer`` blocks and paired only with them.
        """
        # Give each node without a clique a singleton clique ID that cannot collide with a pivot's.
        signatures_df = self._nodes.join(cliques_df.drop("copies"), "node", "left")
        signatures_df = signatures_df.selectExpr(
            "node", "signature", "ifnull(clique, ~node) AS clique"
        )
        largest_cliques_df = (
            self._entries.join(cliques_df, "node")
            .groupBy("bucket", "clique")
            .agg(F.sum("load").alias("load"))
            .groupBy("bucket")
            .agg(expr("max(struct(load, clique)) AS main"))
        )
        block_counts = {
            "outer": expr(
                f"ceil((crowd - ifnull(main.load, 0)) / {self._blocks.text_bytes})"
            ),
            "inner": expr(f"ceil(ifnull(main.load, 0) / {self._blocks.text_bytes})"),
        }
        block_expr = "if(clique = main.clique, outer + pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))"
        return (
            lookup_join(self._entries, largest_cliques_df, "bucket", "left")
            .withColumns(block_counts)
            .where("outer > 0")
            .join(signatures_df, "node")
            .withColumn("block", expr(block_expr))
            .withColumn(
                "other",
                expr(
                    "explode(sequence(0, if(block < outer, outer + inner, outer) - 1))"
                ),
            )
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .selectExpr(
                *TILE_KEYS,
                "int(block > low) AS side",
                "band",
                "node",
                "clique",
                "signature",
            )
        )

    def _in_tiles(
        self,
        df: DataFrame,
        sort_columns: list[str],
        func: Callable[[pa.Table, SimilarityConfig], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``func`` to Arrow tables of complete tiles, with each tile sorted by ``sort_columns``."""
        similarity = self._similarity

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in rebatch_by_group(batches, TILE_KEYS):
                yield from func(table, similarity).to_batches()

        return (
            spread(df, *TILE_KEYS)
            .sortWithinPartitions(*TILE_KEYS, *sort_columns)
            .mapInArrow(process_partition, from_arrow_schema(schema))
        )
