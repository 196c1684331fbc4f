"""Pack many numeric records into each row, for shuffles with one record per word.

As individual Spark rows, these records would be several times larger than their source text.
Instead, each task packs all its records for one partition of the key space into a compressed binary
block (a parcel), and Spark groups the parcels by partition ID (`part`). With very many partitions,
parcels would shrink to single records again, so they are routed through a multi-stage shuffle in
which each stage narrows the destination range by a factor of `fan_out`.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession

from chronoshelf.llm.words import find_run_starts
from chronoshelf.operators.skew import estimate_source_bytes, get_shuffle_partitions

PARCEL_SCHEMA = "part INT, parcel BINARY"
# Columnar records: one array per field.
Records = dict[str, np.ndarray]

# This much stored text has about a million words, whose records fit easily in a task's memory.
_STORED_BYTES_PER_PARTITION = 4 << 20
RECORDS_PER_PARTITION = 1 << 20
# Small enough to stay in the CPU cache while the values are split into byte planes.
_RECORD_BATCH_SIZE = 1 << 15
# Make Arrow use malloc, and make malloc serve arrays below the mmap threshold from its heap and
# retain free heap memory up to the trim threshold.
_ALLOCATOR_SETTINGS = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": 32 << 20,
    "MALLOC_TRIM_THRESHOLD_": 192 << 20,
}


def configure_worker_allocator(spark: SparkSession) -> None:
    """Configure Python workers started after this call to reuse freed memory.

    By default, malloc returns each large array to the OS, so the next allocation incurs a page
    fault every few hundred values. Existing `spark.executorEnv` settings take precedence.
    """
    for name, value in _ALLOCATOR_SETTINGS.items():
        spark.sparkContext.environment.setdefault(name, str(value))


def estimate_partition_count(docs: DataFrame) -> int:
    """Estimate the number of partitions needed for the documents' per-word records."""
    size_based_count = math.ceil(
        estimate_source_bytes(docs) / _STORED_BYTES_PER_PARTITION
    )
    # Spark reports Long.MaxValue when the source size is unknown.
    return max(
        get_shuffle_partitions(docs.sparkSession),
        size_based_count if size_based_count < 1 << 30 else 1,
    )


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each 64-bit hash to one of `num_partitions` equal, contiguous hash ranges."""
    return ((hashes >> 32) + (1 << 31)) * num_partitions >> 32


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Spark's small Arrow batches into tables large enough to fill parcels."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= RECORDS_PER_PARTITION:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Return a view of 64-bit values with one row per byte position, least significant first."""
    return column.view(np.uint8).reshape(-1, 8).T


def _compress(
    records: Records, sort_indices: np.ndarray, run_starts: np.ndarray
) -> Iterator[bytes]:
    """Yield one parcel for each run of records, ordered by `sort_indices`.

    The header holds the record count, then a base value and byte width for each field. The payload
    holds the compressed byte planes of only the low bytes in which a field's values differ.
    """
    columns = [column.view(np.uint64) for column in records.values()]
    widths = [
        (int(column.min() ^ column.max()).bit_length() + 7) // 8 for column in columns
    ]
    field_metadata = [
        value for column, width in zip(columns, widths) for value in (column[0], width)
    ]
    planes = np.empty((sum(widths), len(sort_indices)), np.uint8)
    for start in range(0, len(sort_indices), _RECORD_BATCH_SIZE):
        batch_slice = slice(start, start + _RECORD_BATCH_SIZE)
        output_planes = iter(planes[:, batch_slice])
        for column, width in zip(columns, widths):
            for plane in (
                _byte_planes(column[sort_indices[batch_slice]])[:width] if width else ()
            ):
                next(output_planes)[:] = plane
    compressor = zstandard.ZstdCompressor(level=1)
    for run in np.split(planes, run_starts[1:], axis=1):
        header = np.array([run.shape[1], *field_metadata], np.uint64)
        yield header.tobytes() + compressor.compress(run.tobytes())


def _decompress(parcels: list[bytes], fields: dict[str, str]) -> Records:
    headers = [
        np.frombuffer(parcel, np.uint64, 1 + 2 * len(fields)) for parcel in parcels
    ]
    total_records = sum(int(header[0]) for header in headers)
    offset = 0
    columns = [np.empty(total_records, np.uint64) for _ in fields]
    decompressor = zstandard.ZstdDecompressor()
    for parcel, header in zip(parcels, headers):
        num_records, *field_metadata = header.tolist()
        payload = decompressor.decompress(parcel[header.nbytes :])
        planes = iter(np.frombuffer(payload, np.uint8).reshape(-1, num_records))
        for column, base_value, width in zip(
            columns, field_metadata[::2], field_metadata[1::2]
        ):
            column[offset : offset + num_records] = base_value
            for plane in _byte_planes(column[offset : offset + num_records])[:width]:
                plane[:] = next(planes)
        offset += num_records
    return {
        name: column.view(dtype)
        for (name, dtype), column in zip(fields.items(), columns)
    }


@dataclass(frozen=True)
class ParcelCodec:
    """Encodes records of 64-bit NumPy `fields` and routes each to one of `parts` partitions."""

    fields: dict[str, str]
    parts: int
    fan_out: int = 1024

    @property
    def _stored_fields(self) -> dict[str, str]:
        return {"part": "i8", **self.fields}

    def _strides(self) -> list[int]:
        """Return the number of consecutive partitions that share a parcel at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.parts:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _cut(self, records: Records, stride: int) -> pa.RecordBatch:
        groups = records["part"] // stride
        # A stage has at most `fan_out` consecutive groups, so their low bits identify them.
        low_bits = groups.astype(np.uint16)
        sort_indices = np.argsort(low_bits, kind="stable")
        run_starts = find_run_starts(low_bits[sort_indices])
        parcels = (
            list(_compress(records, sort_indices, run_starts))
            if len(sort_indices)
            else []
        )
        # A parcel that spans several partitions can be sent to any of them for repacking.
        partition_ids = [
            group * stride + zlib.crc32(parcel[-64:]) % stride
            for group, parcel in zip(groups[sort_indices[run_starts]].tolist(), parcels)
        ]
        return pa.record_batch(
            {
                "part": pa.array(partition_ids, pa.int32()),
                "parcel": pa.array(parcels, pa.binary()),
            }
        )

    def pack(self, part: np.ndarray, **columns: np.ndarray | int) -> pa.RecordBatch:
        """Encode records as rows with `PARCEL_SCHEMA`. Runs inside a task."""
        input_columns = {"part": part, **columns}
        records = {
            name: np.broadcast_to(np.asarray(input_columns[name], dtype), len(part))
            for name, dtype in self._stored_fields.items()
        }
        return self._cut(records, self._strides()[0])

    def chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        """Decode parcels and yield their records in bounded chunks. Runs inside a task."""
        buffer, num_records = [], 0
        for parcel in (
            parcel.as_py() for batch in batches for parcel in batch["parcel"]
        ):
            buffer.append(parcel)
            num_records += int.from_bytes(parcel[:8], "little")
            if num_records >= 2 * RECORDS_PER_PARTITION:
                yield _decompress(buffer, self._stored_fields)
                buffer, num_records = [], 0
        yield _decompress(buffer, self._stored_fields)

    def unpack(self, parcels: pa.Table) -> Records:
        return _decompress(parcels["parcel"].to_pylist(), self._stored_fields)

    def _forward(self, parcels: DataFrame, stride: int) -> DataFrame:
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in self.chunks(batches):
                yield self._cut(records, stride)

        return parcels.groupBy("part").applyInArrow(repack, PARCEL_SCHEMA)

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Shuffle and repack parcels until each holds only records for its own `part`."""
        for stride in self._strides()[1:]:
            parcels = self._forward(parcels, stride)
        return parcels

    def by_part(self, parcels: DataFrame) -> GroupedData:
        return self.deliver(parcels).groupBy("part")
