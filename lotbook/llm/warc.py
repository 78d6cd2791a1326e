"""Web archives: writing pages, making whole-file gzip archives seekable, and reading records in parallel.

A single-stream gzip archive is not splittable, so one task must read it sequentially. ``normalise_archives``
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of offsets. Any
number of tasks can then read it, and filtering the index gives random access to individual records.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    sha2,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook import folders
from lotbook.llm import files
from lotbook.llm.batches import TEXT_BYTES_PER_BATCH, split_batches
from lotbook.llm.columns import long_id, text_or_empty
from lotbook.llm.tables import read_pages
from lotbook.llm.warc_records import (
    MalformedArchiveError,
    described,
    build_page_record,
    stream_records,
)
from lotbook.operators.joins import join_dimension
from lotbook.session import StageFn, create_scratch_dir, staging
from lotbook.workers import Batches, map_batches

MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

_GZIP = 16 + zlib.MAX_WBITS
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
_BYTES_PER_ROW = 500


def _with_revisit_targets(
    pages: DataFrame, stage: StageFn, min_revisit_bytes: int
) -> DataFrame:
    """Add the original that each page revisits, if any. Groups by digest rather than by the full payload."""
    payloads = pages.select(
        long_id("page_id"), "url", text_or_empty("html").cast("binary").alias("payload")
    )
    digest = when(octet_length("payload") >= min_revisit_bytes, sha2("payload", 256))
    hashed = payloads.withColumn("digest", digest)
    page = struct(col("page_id").isNull().alias("comes_last"), "page_id", "url")
    groups = hashed.groupBy("digest").agg(
        F.min(page).alias("first"), count("digest").alias("pages")
    )
    joined = join_dimension(
        hashed,
        stage(groups.where(col("pages") > 1).select("digest", "first")),
        ["digest"],
    )
    return joined.select(
        "page_id",
        "url",
        "payload",
        when(col("first") != page, col("first")).alias("original"),
    )


def _write_archive(folder: str, date: str, level: int, batches: Batches) -> Batches:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    if (first_page := next(pages, None)) is None:
        return
    compressor = zlib.compressobj(level, wbits=_GZIP)
    n_records = 0
    with files.whole_file(
        f"{folder}/part-{TaskContext.get().partitionId():07d}{ARCHIVE_SUFFIX}"
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(compressor.compress(build_page_record(date=date, **page)))
            n_records += 1
        stream.write(compressor.flush())
    yield pa.record_batch({"records": [n_records]})


def _finalize_write(record_counts: DataFrame, folder: str) -> int:
    n_records = record_counts.agg(F.sum("records")).first()[0] or 0
    folders.touch(record_counts.sparkSession, f"{folder}/_SUCCESS")
    return n_records


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = 1,
) -> int:
    """Write one WARC record per (page_id, url, html) row to a new or empty folder and return the record count.

    Each partition becomes one gzip stream. Payloads of at least ``min_revisit_bytes`` are deduplicated: the first
    page by id (nulls last), then URL, becomes the response record and the others become revisit records. Exact
    duplicate rows produce identical records. Null html becomes an empty payload and a null URL becomes about:blank.
    Payloads are never truncated, other columns are ignored, and empty input produces no archive.
    """
    folder = files.create_empty_folder(pages.sparkSession, folder)
    with staging(pages.sparkSession) as stage:
        with_targets = _with_revisit_targets(pages, stage, min_revisit_bytes)
        return _finalize_write(
            map_batches(
                with_targets,
                partial(_write_archive, folder, date, level),
                "records long",
            ),
            folder,
        )


def _normalise_archive(source: str, destination: str, name: str, level: int) -> int:
    """Rewrite one archive in bounded memory. The archive is renamed to its final path before its index is."""
    n_records = 0
    with (
        files.open_file(f"{source}/{name}") as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as decompressed,
        files.whole_file(f"{destination}/{name}{INDEX_SUFFIX}") as index,
        files.whole_file(f"{destination}/{name}") as archive,
    ):
        for record in stream_records(io.BufferedReader(decompressed, 1 << 20)):
            compressor, offset = zlib.compressobj(level, wbits=_GZIP), archive.tell()
            for chunk in record.chunks:
                archive.write(compressor.compress(chunk))
            archive.write(compressor.flush())
            entry = {
                "archive": name,
                "offset": offset,
                "length": archive.tell() - offset,
                "record_type": record.fields.get("warc-type"),
                "record_id": record.fields.get("warc-record-id"),
                "url": record.fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            n_records += 1
    return n_records


def normalise_archives(
    spark: SparkSession, source: str, destination: str, level: int = 6
) -> int:
    """Rewrite each NAME.warc.gz in ``source`` to a new or empty folder and return the record count.

    Each record is copied unchanged into its own gzip member, regardless of the original member boundaries. The
    sidecar NAME.warc.gz.index.jsonl has one line per record. A corrupt archive fails the job with an error naming it.
    """
    if not folders.exists(spark, source):
        raise FileNotFoundError(source)
    source, destination = folders.qualify_path(
        spark, source
    ), files.create_empty_folder(spark, destination)

    def normalise_partition(batches: Batches) -> Batches:
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            try:
                yield pa.record_batch(
                    {"records": [_normalise_archive(source, destination, name, level)]}
                )
            except (
                MalformedArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise MalformedArchiveError(f"{name}: {error}") from error

    # Spark lists the files and partitions them by size. The content column is pruned, so it does not read them.
    archives = spark.read.format("binaryFile").load(
        source, pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    names = archives.select(substring_index("path", "/", -1).alias("name"))
    return _finalize_write(
        map_batches(names, normalise_partition, "records long"), destination
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of normalised archives: archive, offset, length, record_type, record_id and url per record."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def _fetch_records(folder: str, batches: Batches) -> Iterator[dict]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for name, archive_entries in groupby(entries, itemgetter("archive")):
        with files.open_file(f"{folder}/{name}") as file:
            # Buffer the file so that adjacent records are fetched in a single read.
            archive = io.BufferedReader(file, 1 << 20)
            for entry in archive_entries:
                archive.seek(entry["offset"])
                member = zlib.decompress(archive.read(entry["length"]), _GZIP)
                yield described(next(stream_records(io.BytesIO(member))))


def read_archives(
    spark: SparkSession,
    folder: str,
    index_filter: Column | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read records from normalised archives, optionally filtered by a predicate on the ``read_index`` columns.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to (the original page_id of a revisit
    record), url and, if ``payloads`` is true, payload. Payloads are always verified against their digests.
    """
    folder, index = folders.qualify_path(spark, folder), read_index(spark, folder)
    schema_ddl = f"{_RECORD_SCHEMA}, payload binary" if payloads else _RECORD_SCHEMA
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        for record in _fetch_records(folder, batches):
            rows.append(record)
            batch_bytes += _BYTES_PER_ROW + len(record["payload"] or b"")
            if batch_bytes >= TEXT_BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    filtered_index = index if index_filter is None else index.where(index_filter)
    return map_batches(
        filtered_index.select("archive", "offset", "length"), read_partition, schema_ddl
    )


def run_web_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the pages, make the archives seekable, and read back each page's record metadata."""
    raw_dir = create_scratch_dir(spark, "streams")
    indexed_dir = output or create_scratch_dir(spark, "archives")
    write_archives(read_pages(spark, data_dir), raw_dir)
    normalise_archives(spark, raw_dir, indexed_dir)
    return read_archives(spark, indexed_dir, payloads=False).drop("url")
