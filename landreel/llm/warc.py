"""Read and write web archive (WARC) files.

Gzip files are not splittable, as decompression must begin at the start of a member. Each file is
therefore streamed record by record in a single task, and the writer limits the size of its files.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, make_valid_utf8, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from landreel.llm.columns import named
from landreel.llm.warc_records import compress_record, read_records
from landreel.operators.joins import lookup_join
from landreel.runtime import staged, task_count
from landreel.storage.files import Folder
from landreel.storage.streams import open_input_file, open_output_stream

BATCH_BYTES = 8 << 20
MAX_BATCH_ROWS = 256
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "file_bytes": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` of every ``.warc.gz`` file in a directory or glob pattern, without reading its content."""
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS path")


def read_archives(files: DataFrame, max_record_bytes: int = 256 << 20) -> DataFrame:
    """Read the WARC files listed in the ``path`` column, returning one row per record.

    Each row has the ``path``, ``offset`` and compressed ``length``, the WARC ``headers`` keyed by lowercase
    name, the ``http_headers`` if any, and the raw ``payload`` with its ``payload_bytes`` and SHA-256
    ``payload_digest``. A record that is corrupt or fails length or digest validation has an ``error``
    instead of the three payload columns, and does not affect other records. Null paths and empty files
    produce no rows, and duplicate paths are read once.

    A record larger than ``max_record_bytes`` is still validated and measured, but its ``payload`` is null.
    Its size is an error only if the headers alone exceed both the limit and 1 MiB.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows, buffered_bytes = [], 0
            with open_input_file(path) as file:
                for record in read_records(file, max_record_bytes):
                    rows.append({"path": path, **vars(record)})
                    buffered_bytes += record.length + len(record.payload or b"")
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    paths = (
        files.select("path")
        .dropna()
        .distinct()
        .repartition(task_count(files.sparkSession))
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def index_records(records: DataFrame) -> DataFrame:
    """Build an index with one row per record returned by ``read_archives``.

    Each row has the record's location, ``page_id``, ``url`` and ``record_type``, and the
    ``payload_bytes`` and SHA-256 ``payload_digest`` of the payload that was read.

    A revisit record inherits both payload columns from the original it references, whose page id is
    in ``refers_to``. All three are null if the original is missing or corrupt.
    """
    metadata = staged(
        records.selectExpr(
            "try_cast(headers['warc-page-id'] AS bigint) AS page_id",
            "payload_bytes",
            "payload_digest",
            "headers['warc-type'] AS record_type",
            "headers['warc-record-id'] AS record_id",
            "headers['warc-refers-to'] AS original_id",
            "headers['warc-target-uri'] AS url",
            "path",
            "offset",
            "error",
        )
    )
    revisits = metadata.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    non_revisits = metadata.where("record_type IS DISTINCT FROM 'revisit'")
    originals = (
        non_revisits.where("error IS NULL")
        .selectExpr(
            "record_id AS original_id",
            "page_id AS refers_to",
            "payload_bytes",
            "payload_digest",
        )
        .dropDuplicates(["original_id"])
        .join(revisits.select("original_id").distinct(), "original_id")
    )
    resolved_revisits = lookup_join(revisits, originals, "original_id", "left")
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id", "original_id"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    level: int = 4,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new ``folder`` and return the manifest of written files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id
    becomes the response record and the rest become revisit records. Duplicates of that row are also
    written as responses, and a null id never counts as the smallest. Null HTML is written as an empty
    payload, and a null URL as ``about:blank``.

    The manifest is stored at ``<folder>/manifest`` with columns ``path``, ``records`` and ``file_bytes``.
    Always read the archive through it: every task attempt writes its own files, and the manifest lists
    only those from successful attempts.
    """
    spark = pages.sparkSession
    payload = coalesce(named(html_column).cast("binary"), lit(b""))
    records = pages.select(
        named(id_column).cast("bigint").alias("page_id"),
        coalesce(make_valid_utf8(named(url_column)), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    uri = Folder(spark, folder).uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(MAX_BATCH_ROWS)
        )
        members = (
            compress_record(*_build_record(date, **row), level)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        yield pa.RecordBatch.from_pylist(
            list(_write_files(members, uri, file_bytes)), _FILES_SCHEMA
        )

    manifest = lookup_join(records, originals, "digest", "left").mapInArrow(
        write, from_arrow_schema(_FILES_SCHEMA)
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def _write_files(members: Iterator[bytes], uri: str, file_bytes: int) -> Iterable[dict]:
    for first_member in members:
        path = f"{uri}/part-{uuid.uuid4().hex}.warc.gz"
        record_count = 1
        with open_output_stream(path) as file:
            bytes_written = file.write(first_member)
            while bytes_written < file_bytes and (member := next(members, None)):
                bytes_written += file.write(member)
                record_count += 1
        yield {"path": path, "records": record_count, "file_bytes": bytes_written}


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Derive a deterministic record id, so a revisit can reference its original without cross-task coordination."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: int | None,
) -> tuple[dict, bytes]:
    is_revisit = original not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
        }
    return headers, http_head.encode() + (b"" if is_revisit else payload)
