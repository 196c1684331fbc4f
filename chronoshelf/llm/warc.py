"""Write pages as WARC 1.1 archives, read archives, and assemble their records into captures.

A capture is a response or revisit record plus its concurrent request and metadata records. These
may be in different files, and the WARC-Concurrent-To reference may point in either direction.
"""

import gzip
import io
import json
import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    md5,
    min_by,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronoshelf.llm.steps import materialize, sparing_disk
from chronoshelf.llm.words import text_or_empty
from chronoshelf.operators.skew import lookup_join, get_shuffle_partitions
from chronoshelf.sources.files import resolve_filesystem
from chronoshelf.sources.hadoop import Folder
from chronoshelf.workspace import removing_steps

RECORD_SCHEMA = """
    path STRING, type STRING, record_id STRING, concurrent_to ARRAY<STRING>, refers_to STRING,
    target_uri STRING, date STRING, content_type STRING, http_head STRING, payload BINARY
"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed in a URI besides letters, digits and `_.-~`.
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_MIN_ARCHIVE_BYTES = 128 << 10
_BATCH_BYTES = 8 << 20


def _serialize_record(
    record_type: str, capture_id: str, fields: dict[str, str], block: bytes
) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(capture_id, record_type),
        **fields,
    }
    lines = (f"{name}: {value}\r\n" for name, value in headers.items())
    header_text = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(
        header_text.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0
    )


def _record_id(capture_id: str, record_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{capture_id} {record_type}').urn}>"


def _serialize_capture(page: dict, date: str) -> bytes:
    """Serialize a page's request, response (or revisit) and metadata records."""
    capture_id = page["capture"]
    payload = page["payload"]
    uri = quote(page["url"] or "about:blank", _URI_CHARACTERS)
    common_fields = {"WARC-Date": date, "WARC-Target-URI": uri}

    response_type = "revisit" if page["original"] else "response"
    fields = {
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"]:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], "response")
    http_prefix = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_head = f"{http_prefix}Content-Length: {len(payload)}\r\n\r\n".encode()
    response = _serialize_record(
        response_type,
        capture_id,
        fields,
        http_head if page["original"] else http_head + payload,
    )

    def serialize_concurrent(record_type: str, content_type: str, block: str) -> bytes:
        extra_fields = {
            "WARC-Concurrent-To": _record_id(capture_id, response_type),
            "Content-Type": content_type,
        }
        return _serialize_record(
            record_type, capture_id, common_fields | extra_fields, block.encode()
        )

    host = uri.partition("://")[2].partition("/")[0]
    request = f"GET {uri} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = json.dumps({"page_id": page["page_id"], "url": page["url"]})
    return (
        serialize_concurrent("request", "application/http; msgtype=request", request)
        + response
        + serialize_concurrent("metadata", "application/json", metadata)
    )


def _find_revisits(summary: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate `capture` to its `original`: same payload, lowest page id."""
    candidates = summary.where(col("size") >= min_bytes)
    sort_key = struct(col("page_id").isNull(), "page_id", "capture")
    originals = (
        candidates.groupBy("digest")
        .agg(F.min(sort_key)["capture"].alias("original"), count("*").alias("count"))
        .where(col("count") > 1)
    )
    duplicates = lookup_join(candidates, materialize(originals), ["digest"], "inner")
    return duplicates.where(col("capture") != col("original")).select(
        "capture", "original"
    )


@removing_steps()
def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write the `page_id`, `url` and `html` of pages to WARC archives in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id (nulls
    last) stores the payload and the others become revisit records. Null html is written as an empty
    payload. A null or empty URL is archived as about:blank, while the metadata keeps the original
    id and URL. Rows that match on all three columns produce one capture. Files have deterministic
    names and are published atomically, so retries create no duplicates.
    """
    spark = pages.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.create()
    fs, root = resolve_filesystem(output_dir.path)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    captures = (
        pages.select(
            "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn("capture", md5(to_json(struct("page_id", "url", "digest"))))
    )
    payload_size = length("payload").alias("size")
    summary = materialize(captures.select("capture", "page_id", "digest", payload_size))
    total_bytes = summary.agg(F.sum("size")).first()[0] or 0
    parallelism = min(get_shuffle_partitions(spark), total_bytes // _MIN_ARCHIVE_BYTES)
    num_archives = max(1, math.ceil(total_bytes / archive_bytes), parallelism)

    # Co-partition revisit markers with their pages so that payloads are shuffled only once.
    capture_window = Window.partitionBy("archive", "capture")
    page_first_window = capture_window.orderBy(col("digest").asc_nulls_last())
    partitioned = (
        captures.unionByName(
            _find_revisits(summary, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("archive", pmod(xxhash64("capture"), lit(num_archives)))
        .repartition(num_archives, "archive")
        .withColumn("rank", row_number().over(page_first_window))
        .withColumn("original", F.max("original").over(capture_window))
        .where(col("rank") == 1)
        .sortWithinPartitions("archive")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_pylist())
        for archive_id, archive_pages in groupby(
            rows, key=lambda page: page["archive"]
        ):
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                for page in archive_pages:
                    stream.write(_serialize_capture(page, date))
            fs.move(temp_path, f"{root}/{archive_id:06d}.warc.gz")
            yield pa.record_batch({"archive": [archive_id]})

    with sparing_disk(spark):
        partitioned.mapInArrow(write_partition, "archive BIGINT").write.save(
            format="noop", mode="append"
        )


def _parse_records(stream: io.BufferedReader, path: str) -> Iterator[dict]:
    for version_line in stream:
        if not version_line.strip():
            continue
        fields, current_values = defaultdict(list), [""]
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t":
                current_values[-1] = f"{current_values[-1]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                current_values = fields[name.lower()]
                current_values.append(value.strip())
        headers = {name: values[0] for name, values in fields.items()}
        if (
            not version_line.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"{path} has a record without a proper header")
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError(f"{path} ends within a record")
        http_head = None
        if headers.get("content-type", "").lower().startswith("application/http"):
            raw_head, _, block = block.partition(b"\r\n\r\n")
            http_head = raw_head.decode("latin-1")
        yield {
            "path": path,
            "type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "concurrent_to": fields["warc-concurrent-to"],
            "refers_to": headers.get("warc-refers-to"),
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "content_type": headers.get("content-type"),
            "http_head": http_head,
            "payload": block,
        }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all `.warc` and `.warc.gz` files in a folder as `RECORD_SCHEMA` rows.

    Files are streamed, so they may be of any size. A corrupt file fails the read with an error
    that names the file.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = resolve_filesystem(path)
            buffer, buffered_bytes = [], 0
            with io.BufferedReader(fs.open_input_stream(fs_path), 1 << 20) as stream:
                for record in _parse_records(stream, path):
                    buffer.append(record)
                    buffered_bytes += len(record["payload"]) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)

    reader = spark.read.format("binaryFile")
    files = reader.load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(read_partition, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with its `response`, nullable `request` and `metadata` array.

    Each record is a struct of all columns of `records`, which must include `type`, `record_id` and
    `concurrent_to`. The records are materialized, so drop unneeded columns first. They are
    deduplicated by id, and if a capture has several requests, the one with the lowest id is used.
    Records without an id, or not linked to a response or revisit, are dropped.
    """
    deduplicated = records.where(col("record_id").isNotNull()).dropDuplicates(
        ["record_id"]
    )
    record_structs = materialize(
        deduplicated.select("type", "record_id", struct("*").alias("record"))
    )
    record_type = col("type")

    forward_links = record_structs.select(
        "record_id", explode("record.concurrent_to").alias("capture_id")
    )
    links = forward_links.union(
        forward_links.select("capture_id", "record_id")
    ).distinct()
    request = min_by("record", when(record_type == "request", col("record_id")))
    metadata = collect_list(
        when(record_type == "metadata", struct("record_id", "record"))
    )
    concurrent_records = (
        links.join(
            record_structs.where(record_type.isin("request", "metadata")), "record_id"
        )
        .groupBy(col("capture_id").alias("record_id"))
        .agg(request.alias("request"), sort_array(metadata)["record"].alias("metadata"))
    )
    return (
        record_structs.where(record_type.isin("response", "revisit"))
        .join(concurrent_records, "record_id", "left")
        .select(
            col("record").alias("response"),
            "request",
            coalesce("metadata", array()).alias("metadata"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`, the capture that a revisit refers to, or null if it is not in the input."""
    captures = materialize(captures)
    is_revisit = col("response.type") == "revisit"
    target_id = col("response.refers_to")
    originals = captures.where(~is_revisit).select(
        col("response.record_id").alias("target"), struct("*").alias("original")
    )
    revisits = captures.where(is_revisit).withColumn("target", target_id)
    resolved = lookup_join(revisits, originals, ["target"], "left").drop("target")
    return resolved.unionByName(captures.where(~is_revisit), allowMissingColumns=True)
