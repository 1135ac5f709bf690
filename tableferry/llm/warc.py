"""Write WARC archives, make single-stream gzip archives seekable, and read records by index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalising decompresses it once, rewrites every record byte for byte as a separate gzip
member, and indexes the members in a JSON Lines ``.idx`` sidecar file. Spark can then partition and
filter the index, and each task decompresses only its own records.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.llm.corpus import id_as_bigint, text_or_empty, valid_utf8_text
from tableferry.llm.files import new_file, create_output_folder, open_file
from tableferry.llm.rows import to_record_batches, iter_rows
from tableferry.llm.warc_records import parse_member, split_into_members
from tableferry.operators.skew import lookup_join
from tableferry.paths import SharedPath
from tableferry.settings import SHUFFLE_PARTITIONS
from tableferry.workspace import save

# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_URN_PREFIX = "urn:page:"

# Index and record columns, mapped to the WARC headers they are read from.
_INDEX_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
_RECORD_HEADERS = {
    **_INDEX_HEADERS,
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}

_INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, "
    + " string, ".join(_INDEX_HEADERS)
    + " string"
)
_WRITE_RESULT_SCHEMA = pa.schema({"archive": pa.string(), "n_records": pa.int64()})
_NORMALISE_RESULT_SCHEMA = _WRITE_RESULT_SCHEMA.append(pa.field("error", pa.string()))
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_RECORD_HEADERS, pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: object,
    *,
    revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    level: int = 1,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new folder, as one gzip stream per ``archive_bytes``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id
    becomes the response record and the others become revisit records. Rows that share that id or
    have a null id are also responses. Null HTML is treated as empty, a missing URL defaults to the
    record's URN, and other columns are ignored. Returns ``n_records`` per ``archive``; empty input
    produces no archives.
    """
    hashed_pages = pages.select(
        id_as_bigint(id_col).alias("page_id"),
        valid_utf8_text(url_col).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    responses = (
        hashed_pages.where(F.length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), F.min("page_id").alias("lowest_id"))
        .where("lowest_id < response_id")
        .drop("lowest_id")
    )
    records = lookup_join(hashed_pages, responses, ["content"]).select(
        _build_record(datetime.now(UTC))
    )
    folder_uri = create_output_folder(pages.sparkSession, folder).uri
    write_partition = partial(_write_streams, folder_uri, archive_bytes, level)
    return save(
        records.mapInArrow(write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA))
    ).rows


def normalise_archives(
    spark: SparkSession, source: object, folder: object, *, level: int = 4
) -> DataFrame:
    """Rewrite each ``*.gz`` archive in ``source`` to a new folder as a seekable, indexed archive.

    Records are streamed, so they need not fit in memory, and inputs may have any gzip member
    layout. Returns ``n_records`` per ``archive``. A corrupt archive produces no files and reports
    an ``error`` without failing the others.
    """
    paths = (
        spark.read.format("binaryFile")
        .load(str(source), pathGlobFilter="*.gz")
        .select("path")
    )
    normalise = partial(
        _normalise_files, create_output_folder(spark, folder).uri, level
    )
    return save(
        paths.mapInArrow(normalise, from_arrow_schema(_NORMALISE_RESULT_SCHEMA))
    ).rows


def read_index(spark: SparkSession, folder: object) -> DataFrame:
    """Read the ``archive``, ``offset``, ``length``, id, type and URL of every normalised record."""
    return spark.read.json(
        str(folder), _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter="*.idx"
    )


def read_records(index: DataFrame, folder: object) -> DataFrame:
    """Read the records referenced by the given :func:`read_index` rows.

    ``payload`` is the HTTP body, or the whole content block for non-HTTP records. It is empty for a
    revisit record, whose ``payload_bytes`` and ``stated_digest`` describe the original payload.
    """
    spark = index.sparkSession
    read_partition = partial(_read_members, SharedPath(spark, folder).uri)
    return (
        index.select("archive", "offset", "length")
        .repartitionByRange(SHUFFLE_PARTITIONS.of(spark), "archive", "offset")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a :func:`write_archives` record id, or null for any other id."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN_PREFIX}(-?\d+)>$", 1).try_cast(
        "bigint"
    )


def _build_record(written_at: datetime) -> Column:
    def format_header(name: str, *value_parts: Column | str) -> Column:
        """Build a header line. A null value makes the line null, which omits it from the record."""
        return F.concat(*map(F.lit, (f"{name}: ", *value_parts, "\r\n")))

    is_revisit = F.col("page_id") < F.col("response_id")
    page_urn = F.concat_ws("", F.lit(_PAGE_URN_PREFIX), "page_id")
    url = F.col("url")
    for unsafe_char in "\r\n\t ":
        url = F.replace(url, F.lit(unsafe_char), F.lit(f"%{ord(unsafe_char):02X}"))
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    warc_header = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        format_header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        format_header("WARC-Record-ID", "<", page_urn, ">"),
        format_header("WARC-Date", f"{written_at:%Y-%m-%dT%H:%M:%SZ}"),
        format_header(
            "WARC-Target-URI", F.when(F.col("url") == "", page_urn).otherwise(url)
        ),
        format_header("WARC-Payload-Digest", "sha1:", F.sha1("payload")),
        format_header("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
        format_header(
            "WARC-Refers-To",
            f"<{_PAGE_URN_PREFIX}",
            F.when(is_revisit, F.col("response_id")),
            ">",
        ),
        format_header("WARC-Truncated", F.when(is_revisit, "length")),
        format_header("Content-Type", "application/http; msgtype=response"),
        format_header("Content-Length", F.length(block)),
        F.lit("\r\n"),
    )
    return F.concat(warc_header.cast("binary"), block, F.lit(b"\r\n\r\n")).alias(
        "record"
    )


def _write_streams(
    folder_uri: str, archive_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, results = iter_rows(batches), []
    for first_record in records:
        name = f"pages-{TaskContext.get().partitionId():06}-{len(results):04}.warc.gz"
        n_records = n_bytes = 0
        with (
            new_file(f"{folder_uri}/{name}") as file,
            gzip.open(file, "wb", level) as stream,
        ):
            for (record,) in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                if n_bytes >= archive_bytes:
                    break
        results.append((name, n_records))
    return to_record_batches(results, _WRITE_RESULT_SCHEMA)


def _normalise_files(
    folder_uri: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = []
    for (uri,) in iter_rows(batches):
        name = uri.rpartition("/")[2]
        try:
            results.append((name, _normalise_file(uri, folder_uri, name, level), None))
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            results.append((name, 0, str(error)))
    return to_record_batches(results, _NORMALISE_RESULT_SCHEMA)


def _normalise_file(uri: str, folder_uri: str, name: str, level: int) -> int:
    offset = n_records = 0
    # The index is published after its archive, so it never references a missing file.
    with (
        open_file(uri) as source,
        gzip.open(source) as decompressed,
        new_file(f"{folder_uri}/{name}.idx") as index,
        new_file(f"{folder_uri}/{name}") as archive,
    ):
        for headers, length in split_into_members(decompressed, archive, level):
            metadata = {
                column: headers.get(header) for column, header in _INDEX_HEADERS.items()
            }
            entry = {"archive": name, "offset": offset, "length": length, **metadata}
            index.write(f"{json.dumps(entry)}\n".encode())
            offset, n_records = offset + length, n_records + 1
    return n_records


def _read_members(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[tuple]:
        for name, members in groupby(iter_rows(batches), itemgetter(0)):
            with open_file(f"{folder_uri}/{name}") as archive:
                for _, offset, length in members:
                    headers, payload_bytes, payload = parse_member(
                        archive.read_at(length, offset)
                    )
                    yield *map(
                        headers.get, _RECORD_HEADERS.values()
                    ), payload_bytes, payload

    return to_record_batches(iter_records(), _RECORD_SCHEMA)
