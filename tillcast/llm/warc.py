"""Write pages as WARC, make whole-file gzip archives seekable, and read them in parallel.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` decompresses each such file once and rewrites every record as a separate gzip member, with a
sidecar index of offsets. Any task can then read any record by random access.
"""

import json
import math
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm.sieve import flag_possible_matches
from tillcast.llm.warc_files import (
    GZIP_WBITS,
    CorruptArchiveError,
    created,
    gzip_members,
    open_input_file,
    split_record,
)
from tillcast.operators.joins import lookup_join
from tillcast.sources.workspace import materialize

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

INDEX_SUFFIX = ".index.jsonl"
INDEX = "archive string, offset long, length long, record_type string, record_id string, url string"
SUMMARY = "source string, archive string, records long, bytes long, damage string"
RECORDS = "archive string, offset long, headers map<string, string>, payload binary"

# Target compressed bytes per read task, and uncompressed bytes per batch returned to Spark.
TASK_BYTES = 32 << 20
BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime = UNKNOWN_TIME,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, as whole-file gzip archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response, and the others become revisits without a payload. Null ids sort lowest, and duplicate rows produce
    duplicate records. Null html is written as empty, and a null URL as ``about:blank``. Empty input produces archives
    with no records.
    """
    html = coalesce("html", lit(""))
    pages = pages.select(
        "page_id", "url", html.alias("html"), xxhash64(html).alias("html_hash")
    )
    is_large = octet_length("html") >= min_revisit_bytes
    duplicate_hashes = (
        pages.where(is_large)
        .groupBy("html_hash")
        .count()
        .where("count > 1")
        .select("html_hash")
    )
    pages = flag_possible_matches(
        pages, col("html_hash"), materialize(duplicate_hashes, "shared_payloads")
    )
    pages = pages.withColumn("digest", sha1("html")).withColumn(
        "record_id", _record_id()
    )
    maybe_duplicate = is_large & col("may_match")
    join_keys = ["digest", "html_hash"]
    originals = pages.where(maybe_duplicate).groupBy(*join_keys)
    originals = originals.agg(
        F.max(struct("page_id", "record_id"))["record_id"].alias("original")
    )
    pages = lookup_join(pages.where(maybe_duplicate), originals, join_keys).unionByName(
        pages.where(~maybe_duplicate), True
    )
    pages.select(_format_record(captured_at)).write.text(
        folder, compression="gzip", lineSep=2 * CRLF
    )


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite the gzip archives at ``source`` (a folder or glob) into a new ``folder``, each with a sidecar index.

    Record bytes and order are preserved. Files are streamed, so memory is bounded by one compressed record. Outputs
    are renamed to their final paths only when complete, and task retries are idempotent. Multi-member archives are
    accepted, and an empty input archive produces an empty output archive.

    Returns one row per file: its ``source``, the new ``archive``, its ``records`` and ``bytes`` counts, and ``damage``,
    the error message if corruption stopped the read early and otherwise null. Records before the corruption are kept.
    """
    files = spark.read.format("binaryFile").load(source).select("path")
    output_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = output_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if fs.exists(output_path):
        raise FileExistsError(f"{folder} already exists.")
    fs.mkdirs(output_path)
    folder = fs.makeQualified(output_path).toString()
    schema = to_arrow_schema(StructType.fromDDL(SUMMARY))

    def normalise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _normalise_archive(path, folder)
                    for path in batch["path"].to_pylist()
                ],
                schema,
            )

    partitioned_files = files.repartitionByRange(max(files.count(), 1), "path")
    return materialize(
        partitioned_files.mapInArrow(normalise_batches, SUMMARY), "normalised"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: each record's ``archive``, ``offset``, ``length``, type, id and URL."""
    index = spark.read.schema(INDEX).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    index_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return index.withColumn(
        "archive", concat(regexp_extract(index_path, "^(.*/)", 1), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in an optionally filtered index, balancing partitions regardless of file sizes.

    Returns ``archive``, ``offset``, the ``headers`` keyed by lowercase name, and the ``payload``: the record's content
    block, without the HTTP headers if it contains an HTTP message.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS))

    def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records, buffered_bytes = [], 0
        for archive, archive_entries in groupby(entries, itemgetter("archive")):
            with open_input_file(archive) as file:
                for entry in archive_entries:
                    file.seek(entry["offset"])
                    record = zlib.decompress(file.read(entry["length"]), GZIP_WBITS)
                    headers, payload = split_record(record)
                    records.append({**entry, "headers": headers, "payload": payload})
                    buffered_bytes += len(record)
                    if buffered_bytes > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    locations = index.select("archive", "offset", "length")
    (total_bytes,) = locations.agg(F.sum("length")).first()
    num_partitions = max(
        math.ceil((total_bytes or 0) / TASK_BYTES),
        index.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_locations = locations.repartitionByRange(
        num_partitions, "archive", "offset"
    ).sortWithinPartitions("archive", "offset")
    return sorted_locations.mapInArrow(fetch_records, RECORDS)


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Compute payload metadata for each response and revisit, resolving revisits to their original responses.

    Returns ``page_id``, ``payload_bytes``, the SHA-1 ``payload_digest``, ``record_type``, the page that a revisit
    ``refers_to``, and ``url``. Size and digest come from the payload actually read. A revisit whose response is missing
    from ``records`` has null ``payload_bytes``, ``payload_digest`` and ``refers_to``.
    """
    headers = col("headers")
    metadata = records.select(
        headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "original"
        ),
    )
    metadata = materialize(metadata, "archive_records")
    responses = metadata.where(col("record_type") == "response")
    revisits = metadata.where(col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    payload_info = struct(
        "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    originals = (
        responses.groupBy("original")
        .agg(F.max(payload_info).alias("facts"))
        .select("original", "facts.*")
    )
    return responses.unionByName(
        lookup_join(revisits, originals, ["original"]), allowMissingColumns=True
    ).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id() -> Column:
    """Build a deterministic name-based UUID, so that references to a record stay valid across task retries."""
    digest = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(captured_at: datetime) -> Column:
    """Format a page as a WARC record, without the two trailing CRLFs."""

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        return concat_ws(CRLF, lit(first_line), *lines, lit(CRLF))

    is_revisit = coalesce(col("original") != col("record_id"), lit(False))
    payload = when(is_revisit, lit("")).otherwise(col("html"))
    url = coalesce("url", lit("about:blank"))
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("html"),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original")),
        "WARC-Truncated": when(is_revisit, "length"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    return concat(format_header("WARC/1.1", warc_fields), http_header, payload)


def _normalise_archive(source: str, folder: str) -> dict:
    """Rewrite one archive. The output name includes a path hash, so same-named files in other folders don't collide."""
    stem = source.rpartition("/")[2].partition(".")[0]
    name = f"{stem}-{xxhash.xxh64_hexdigest(source.encode())}.warc.gz"
    num_records, offset, error_message = 0, 0, None
    # The archive is committed first, so an index never points to an incomplete archive.
    with created(f"{folder}/{name}{INDEX_SUFFIX}") as index, created(
        f"{folder}/{name}"
    ) as archive:
        with open_input_file(source) as file:
            try:
                for headers, member in gzip_members(file):
                    entry = {
                        "archive": name,
                        "offset": offset,
                        "length": len(member),
                        "record_type": headers.get("warc-type"),
                        "record_id": headers.get("warc-record-id"),
                        "url": headers.get("warc-target-uri"),
                    }
                    archive.write(member)
                    index.write(json.dumps(entry).encode() + b"\n")
                    num_records, offset = num_records + 1, offset + len(member)
            except CorruptArchiveError as error:
                error_message = str(error)
    return {
        "source": source,
        "archive": f"{folder}/{name}",
        "records": num_records,
        "bytes": offset,
        "damage": error_message,
    }
