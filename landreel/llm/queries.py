"""Predefined queries that run the operators on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    floor,
    length,
    lit,
    sha2,
    transform,
    when,
)

from landreel.functions.numbers import is_finite
from landreel.llm import bpe, entities, secret_scan, warc
from landreel.llm.columns import text_or_empty, word_count
from landreel.llm.jaccard import JaccardJoin
from landreel.llm.language import fit_language_model, identify_languages
from landreel.llm.mixing import mix_sources, assign_round_robin_weights
from landreel.llm.sanitisation import sanitise
from landreel.llm.sharding import assign_shards
from landreel.llm.spans import span_audit_columns
from landreel.llm.top_k import top_k_search
from landreel.llm.vocabulary import Vocabulary
from landreel.runtime import new_scratch_path, staged
from landreel.sources.tables import read_table

SHARDS = 24
# Per-record overhead of the length prefix.
RECORD_HEADER_BYTES = 8


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding, with components quantised to steps of 1/64."""
    quantised = transform(
        "embedding", lambda x: when(is_finite(x), floor(64 * x.cast("double")))
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("embedding")
    )
    return top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, using round-robin source weights 1-3 and the corpus size as budget."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = staged(
        docs.select("doc_id", "source", word_count(text_or_empty("text")).alias("size"))
    )
    mixed_docs = mix_sources(doc_sizes, assign_round_robin_weights(doc_sizes))
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards balanced by row count and source mix, with each record's size and checksum.

    ``law`` names the balancing criterion. Adding a shard reassigns most rows, so ``grown_shard`` is always null.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(staged(records), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII and PII-disclosing terms in each document, with a hash of the sanitised text."""
    sanitised_docs = sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    audit_columns = span_audit_columns(col("spans"), entities.BASE_KINDS)
    return sanitised_docs.select(
        "doc_id", *audit_columns, sha2("sanitised", 256).alias("sanitised_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2 AS held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, Vocabulary.load(), round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return JaccardJoin(docs).classes().drop("text")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back and index the records."""
    files = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    index = warc.index_records(warc.read_archives(files))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with a hash of the redacted text."""
    scanned_docs = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    audit_columns = span_audit_columns(col("spans"), secret_scan.BASE_KINDS)
    return scanned_docs.select(
        "doc_id", *audit_columns, sha2("redacted", 256).alias("redacted_sha256")
    )
