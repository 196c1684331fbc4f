"""List files, stream new arrivals, split files into records and write files."""

import codecs
import io
import posixpath
import re
import secrets
import sys
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronoshelf.operators.skew import repartition_across_cores
from chronoshelf.sources.hadoop import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 4 << 20

_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"
)
_LISTING_SCHEMA = "path STRING, length BIGINT"
_LISTING_ARROW_SCHEMA = pa.schema({"path": pa.string(), "length": pa.int64()})
_CHUNK_SCHEMA = "first BINARY, records_before BIGINT, records ARRAY<BINARY>"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    scheme, rest = re.fullmatch(r"(?:(\w+):)?(.*)", path, re.DOTALL).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), posixpath.abspath(re.sub("^/+", "/", rest))
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the `path` and `length` of matching files, including empty files.

    A single task lists the top-level folder, then its subfolders are listed in parallel.
    """

    def iter_entries(parent: str, recursive: bool) -> Iterator[dict]:
        filesystem, root = resolve_filesystem(parent)
        for info in filesystem.get_file_info(
            fs.FileSelector(root, recursive=recursive)
        ):
            relative_path = posixpath.relpath(info.path, root)
            should_include = (
                fnmatchcase(info.base_name, pattern) if info.is_file else not recursive
            )
            if should_include and not re.search(r"(^|/)[_.]", relative_path):
                length = info.size if info.is_file else None
                yield {"path": f"{parent}/{relative_path}", "length": length}

    def expand_folders(listing_df: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(batches):
            for batch in batches:
                is_folder = batch["length"].is_null()
                yield batch.drop_null().cast(_LISTING_ARROW_SCHEMA)
                for parent in batch["path"].filter(is_folder).to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(iter_entries(parent, recursive)), _LISTING_ARROW_SCHEMA
                    )

        return listing_df.mapInArrow(expand_batches, _LISTING_SCHEMA)

    root_columns = lit(Folder(spark, folder).path).alias("path"), lit(None).cast(
        "long"
    ).alias("length")
    top_level_df = expand_folders(
        spark.range(1, numPartitions=1).select(*root_columns), recursive=False
    )
    return expand_folders(
        repartition_across_cores(top_level_df, "path"), recursive=True
    )


def filter_new_files(files_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the files whose `path` is not in `seen_df`, without collecting it to the driver."""
    # Force a sort-merge join: paths compress so well that Spark would broadcast millions of them.
    return files_df.join(
        seen_df.select("path").distinct().hint("merge"), "path", "left_anti"
    )


def stream_file_paths(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the `path` of each matching file as it arrives. Spark skips empty files.

    The driver lists and tracks every file. For very large numbers of files, use an `ArrivalLog`.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return reader.load(folder, pathGlobFilter=pattern, **options).select("path")


class ArrivalLog:
    """A Parquet table at `log` with one row per matching file discovered in a folder.

    Executors list the folder and write the table, so a stream only tracks the few log files,
    regardless of how many source files arrive. Concurrent pollers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, pattern: str, log: str):
        self._spark = spark
        self._folder = folder
        self._pattern = pattern
        self._log = log
        Folder(spark, log).create()

    def poll(self) -> None:
        """Append newly discovered files to the log. This also completes an interrupted poll."""
        seen_df = self._spark.read.schema(_LISTING_SCHEMA).parquet(self._log)
        new_files_df = filter_new_files(
            list_files(self._spark, self._folder, self._pattern), seen_df
        )
        # A unique attempt ID stops this write from committing pending files left by a crashed job.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        new_files_df.write.options(**write_options).parquet(self._log, "append")

    def stream(self) -> DataFrame:
        """Stream the `path` of each logged file, skipping empty files like `stream_file_paths`."""
        log_df = self._spark.readStream.schema(_LISTING_SCHEMA).parquet(self._log)
        return log_df.where("length > 0").select("path")


def _iter_record_chunks(
    stream: BinaryIO,
    record_pattern: re.Pattern,
    partial_pattern: re.Pattern,
    chunk_bytes: int,
) -> Iterator[list[bytes]]:
    """Yield a stream's records one chunk at a time. Only the last list may be empty."""
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    buffer += stream.read(chunk_bytes)
    remainder = b""
    # Grow the read size with the partial record to avoid rescanning a long record many times.
    while chunk := stream.read(max(chunk_bytes, len(remainder))):
        matches = list(partial_pattern.finditer(buffer))
        remainder = (
            matches.pop()[0] if matches and matches[-1].end() == len(buffer) else b""
        )
        if matches:
            yield [match[0] for match in matches]
        buffer = remainder + chunk
    yield [match[0] for match in record_pattern.finditer(buffer)]


def cut(
    files_df: DataFrame, record_pattern: str, partial_pattern: str | None = None
) -> DataFrame:
    """Split UTF-8 files of any size into records matching a regex, buffering one chunk at a time.

    Files are read from `content` if present, otherwise from `path`. Each file yields at least one
    row with its non-content columns, its `first` record, a chunk of `records` and that chunk's
    record offset in `records_before`. `partial_pattern` must match a truncated record through to
    its end, and is only needed if `record_pattern` does not.
    """
    patterns = [
        re.compile(pattern.encode())
        for pattern in (record_pattern, partial_pattern or record_pattern)
    ]
    schema = StructType(
        [*files_df.drop("content").schema, *StructType.fromDDL(_CHUNK_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    chunk_bytes = CHUNK_BYTES

    def open_file(file: dict) -> BinaryIO:
        if "content" in file:
            return io.BytesIO(file["content"])
        filesystem, resolved_path = resolve_filesystem(file["path"])
        return filesystem.open_input_stream(resolved_path, compression=None)

    def iter_chunks(file: dict) -> Iterator[dict]:
        first_record, offset = None, 0
        with open_file(file) as stream:
            for records in _iter_record_chunks(stream, *patterns, chunk_bytes):
                first_record = first_record or next(iter(records), None)
                yield file | {
                    "first": first_record,
                    "records_before": offset,
                    "records": records,
                }
                offset += len(records)

    def split_files(batches):
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for chunk in (
                chunk for file in batch.to_pylist() for chunk in iter_chunks(file)
            ):
                buffer.append(chunk)
                buffered_bytes += sum(map(len, chunk["records"]))
                if buffered_bytes >= chunk_bytes:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    partitioned_df = (
        files_df
        if "content" in files_df.columns
        else repartition_across_cores(files_df, "path")
    )
    return partitioned_df.mapInArrow(split_files, schema).withColumns(
        {
            "first": col("first").cast("string"),
            "records": col("records").cast("array<string>"),
        }
    )


def write(files_df: DataFrame, folder: str) -> None:
    """Write each row's `content` to the file `name`. Each write is atomic, even on task retry."""
    filesystem, root = resolve_filesystem(folder)
    filesystem.create_dir(root)

    def write_files(batches):
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.create_dir(posixpath.dirname(f"{root}/{name}"))
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    contents_df = files_df.select("name", col("content").cast("binary"))
    contents_df.mapInArrow(write_files, "name STRING").write.save(
        format="noop", mode="append"
    )
