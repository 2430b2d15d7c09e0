"""Write pages as WARC 1.1 archives (ISO 28500) and read archives of any size in byte-range splits.

Spark expressions build and parse the headers and detect duplicate payloads. Python tasks only
compress, scan and decompress. They access files through PyArrow, which must support the folder's
file system.
"""

from __future__ import annotations

import gzip
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardflow.llm.corpus import named
from wardflow.llm.warc_members import BLANK_LINE, ArchiveReader, GzipMember
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import Location, ScratchSpace, store
from wardflow.sources.tables import SPLIT_BYTES

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"
PAGE_ID_FIELD = "Page-ID"
# The standard WARC profile URI for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_SPLIT_BYTES = 1 << 20
# The base-32 alphabets used by Spark's conv() and by RFC 4648 digests, respectively.
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BATCH_BYTES = 4 << 20
_MEMBER_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "warc_header": pa.string(),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: Location,
    min_revisit_bytes: int | None = 1000,
    date: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> int:
    """Write one record per row to a new ``folder``, one file per task, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ID is
    stored as a ``response`` and the others become ``revisit`` records that refer to it. Pass
    ``None`` to disable deduplication. ``date`` is the capture time and defaults to now.

    Text is stored untruncated as UTF-8, and null text as an empty payload. A null URL becomes
    ``about:blank``, and whitespace in URLs is percent-encoded. Null IDs rank lowest. Duplicate rows
    are all written and share a record ID. Other columns are ignored, and empty input produces no
    archive files.

    Each file is committed atomically, and a retried task overwrites only its own output. The
    ``_SUCCESS`` marker is written last.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    captured = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    keyed_pages = _add_record_identifiers(pages, id_col, url_col, payload_col)
    can_revisit = F.octet_length("payload") >= F.lit(min_revisit_bytes)
    with ScratchSpace(pages.sparkSession, "warc-writer") as scratch:
        originals = scratch.store(
            keyed_pages.where(can_revisit)
            .groupBy("content")
            .agg(
                F.expr("max(struct(id, record_id, url)) AS original"),
                F.count("*").alias("n"),
            )
            .where("n > 1"),
            "originals",
        )
        records = lookup_join(keyed_pages, originals, ["content"], "left").select(
            _build_record(captured)
        )
        record_counts = records.mapInArrow(
            partial(_write_file, folder.uri(), captured), "n_records long"
        )
        n_records = record_counts.agg(F.sum("n_records")).first()[0] or 0
    (folder / "_SUCCESS").touch()
    return n_records


def read_warc(source: Location, split_bytes: int | None = None) -> DataFrame:
    """Read a ``.warc.gz`` file, or all such files under a folder, without needing an index.

    Each row holds a record's ``path``, ``offset``, ``stored_bytes``, ``record_type``,
    ``record_id``, ``refers_to``, ``url``, ``date``, ``page_id`` and ``stated_digest``, plus the raw
    ``warc_header``, ``http_header`` and ``payload``. Missing fields are null. Each contiguous byte
    range that is not a valid record in its own gzip member produces one row of type ``damaged``.

    Files are read in splits of ``split_bytes``, sized by default to use all cores. The result does
    not depend on the split size. A task holds one record plus a few megabytes in memory at a time.
    """
    reader = source.spark.read.options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = (
        reader.load(source.path, "binaryFile")
        .select("path", "length")
        .where("length > 0")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 1
    bytes_per_core = math.ceil(
        total_bytes / source.spark.sparkContext.defaultParallelism
    )
    bytes_per_task = min(SPLIT_BYTES, max(MIN_SPLIT_BYTES, bytes_per_core // 4))
    split_bytes = split_bytes or bytes_per_task
    split_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    members = (
        files.select("path", F.explode(split_offsets).alias("start"))
        .repartitionByRange(math.ceil(total_bytes / bytes_per_task), "path", "start")
        .mapInArrow(
            partial(_read_ranges, split_bytes), from_arrow_schema(_MEMBER_SCHEMA)
        )
    )

    def extract_field(name: str) -> Column:
        value = F.regexp_extract("warc_header", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
        return F.nullif(F.rtrim(value), F.lit(""))

    is_damaged = F.col("warc_header").isNull()
    return members.withColumns(
        {
            "record_type": F.when(is_damaged, DAMAGED).otherwise(
                extract_field("WARC-Type")
            ),
            "record_id": extract_field("WARC-Record-ID"),
            "refers_to": extract_field("WARC-Refers-To"),
            "url": extract_field("WARC-Target-URI"),
            "date": extract_field("WARC-Date").try_cast("timestamp"),
            "page_id": extract_field(PAGE_ID_FIELD).try_cast("long"),
            "stated_digest": extract_field("WARC-Payload-Digest"),
        }
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Return responses and revisits, filling each revisit's ``columns`` from its original response.

    Pass ``payload`` or any columns derived from it. Also adds ``original_page_id``. All of these
    are null for a revisit whose response is missing. ``records`` is scanned several times, so
    materialize it first.
    """
    responses, revisits = (
        records.where(F.col("record_type") == t) for t in (RESPONSE, REVISIT)
    )
    referenced_ids = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    originals = store(
        lookup_join(responses, referenced_ids, ["record_id"], "left_semi")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(
            F.min(F.struct(F.col("page_id").alias("original_page_id"), *columns)).alias(
                "own"
            )
        )
        .select("refers_to", "own.*"),
        "revisited-records",
    )
    resolved = lookup_join(revisits.drop(*columns), originals, ["refers_to"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _add_record_identifiers(
    pages: DataFrame, id_col: str, url_col: str, payload_col: str
) -> DataFrame:
    """Normalize the input columns and add a content hash and a deterministic record ID.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    url = F.coalesce(
        F.nullif(named(url_col).cast("string"), F.lit("")), F.lit("about:blank")
    )
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    payload = F.coalesce(named(payload_col).cast("binary"), F.lit(b""))
    record_hash = F.sha2(F.concat_ws(" ", "content", "url", "id"), 256)
    uuid_substitution = (
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
    return (
        pages.select(named(id_col).cast("long"), url, payload)
        .toDF("id", "url", "payload")
        .withColumn("content", F.sha2("payload", 256))
        .withColumn("record_id", F.regexp_replace(record_hash, *uuid_substitution))
    )


def _build_record(captured: str) -> Column:
    is_revisit = F.col("original.record_id") != F.col("record_id")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": captured,
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": _labelled_sha1("payload"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
            "WARC-Refers-To-Date": F.when(is_revisit, captured),
            PAGE_ID_FIELD: F.col("id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length(http_header) + F.octet_length(body),
        },
    )
    return F.concat(warc_header, http_header, body, F.lit(BLANK_LINE)).alias("record")


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header block to bytes, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(v).cast("string"))
        for name, v in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _labelled_sha1(payload_col: str) -> Column:
    hex_chunks = F.regexp_extract_all(F.sha1(payload_col), F.lit(".{10}"), 0)
    base32_chunks = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.concat(
        F.lit("sha1:"), F.translate(F.array_join(base32_chunks, ""), *_BASE32_ALPHABETS)
    )


def _write_file(folder: str, captured: str, batches) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first_record := next(records, None)) is None:
        return
    fs, path = _resolve_file_system(folder)
    name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(path)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        for n_records, record in enumerate(
            chain([_build_warcinfo(name, captured), first_record], records)
        ):
            file.write(gzip.compress(record, compresslevel=6, mtime=0))
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"n_records": [n_records]})


def _build_warcinfo(file_name: str, captured: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = "software: wardflow\r\nformat: WARC File Format 1.1\r\n"
    return (
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{uuid.uuid4().urn}>\r\n"
        f"WARC-Date: {captured}\r\nWARC-Filename: {file_name}\r\n"
        f"Content-Type: application/warc-fields\r\nContent-Length: {len(fields)}\r\n\r\n{fields}"
    ).encode() + BLANK_LINE


def _read_ranges(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        (fs, path), rows, buffered_bytes = _resolve_file_system(split["path"]), [], 0
        with fs.open_input_file(path) as file:
            for member in ArchiveReader(file).members(
                split["start"], split["start"] + split_bytes
            ):
                rows.append({"path": split["path"], **_member_to_row(member)})
                buffered_bytes += len(member.header or b"") + len(member.block or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)


def _member_to_row(member: GzipMember) -> dict:
    row = {"offset": member.start, "stored_bytes": member.end - member.start}
    if member.header:
        row |= {
            "warc_header": member.header.decode(errors="replace"),
            "payload": member.block,
        }
        if _HTTP_CONTENT_TYPE_PATTERN.search(member.header):
            http_header, _, row["payload"] = member.block.partition(BLANK_LINE)
            row["http_header"] = http_header.decode("latin-1")
    return row


def _resolve_file_system(hadoop_path: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop path to a PyArrow file system and path.

    Hadoop paths are not percent-encoded and use the ``s3a`` scheme for S3.
    """
    scheme, host, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", hadoop_path
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )
