import csv
import io
from collections import defaultdict
from itertools import groupby
from random import Random

import pytest

from chronoshelf.schemas import CATALOG_CSV_SCHEMA
from chronoshelf.sources import csv_files, files
from tests.support import one_by_one
from tests.support.frames import (
    OPEN_END_DT,
    SECOND,
    format_timestamp,
    assert_same_rows,
    create_df,
    collect_rows,
)
from tests.support.job_runs import parametrize_job_runs

HEADER = "id,category_id,title,price\n"


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 22])
def test_titles_round_trip_with_mixed_quoting_and_line_endings(
    spark, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(files, "CHUNK_BYTES", chunk_bytes)
    rng = Random(5)
    buffer = io.StringIO(HEADER)
    expected = []
    buffer.seek(len(HEADER))
    fragments = [*'a ",\n\rя#\\\t😀\x00', "\r\n", chr(0xFFFF)]
    for product_id in range(3000):
        title = "".join(rng.choices(fragments, k=rng.randint(1, 5)))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        expected.append((product_id, None, title, 1))
        writer.writerow(expected[-1])
    expected.append((-1, None, '"long"\n' * 20_000, 1))
    writer.writerow(expected[-1])

    file_df = create_df(
        spark, "path STRING, content BINARY", [("a.csv", buffer.getvalue().encode())]
    )
    valid_df = csv_files.good(csv_files.check(file_df, CATALOG_CSV_SCHEMA))
    assert_same_rows(valid_df.drop("path", "record_no"), expected)


def test_invalid_records_and_files_are_quarantined_once_with_reason(
    spark, workspace, tmp_path
):
    # The malformed records are synthetic.
    records = '1,2,a\n\n1,2,"b",3.5\n1,,17" screen, 4 \n1,2,d,3,\n'
    (tmp_path / "mixed.csv").write_text(HEADER + records)
    (tmp_path / "headless.csv").write_text("1,2,a,3\n1,2,b,3\n")
    (tmp_path / "header only.csv").write_text(HEADER)
    (tmp_path / "deep/er").mkdir(parents=True)
    (tmp_path / "deep/er/empty.csv").write_text("")
    (tmp_path / "deep/_hidden.csv").write_text("")
    (tmp_path / "deep/other.txt").write_text("")

    for _ in range(2):
        valid_df = csv_files.read(
            spark, str(tmp_path), CATALOG_CSV_SCHEMA, workspace.folder("quarantine")
        )

    assert_same_rows(valid_df.drop("path"), [(3, 1, None, '17" screen', 4)])
    assert_same_rows(
        spark.read.parquet(workspace.folder("quarantine")).drop("path", "batch"),
        [
            (1, "wrong number of fields", "1,2,a"),
            (2, "bad price", '1,2,"b",3.5'),
            (4, "wrong number of fields", "1,2,d,3,"),
            (0, "wrong header", "1,2,a,3"),
            (0, "wrong header", None),
        ],
    )


def test_large_file_is_split_into_bounded_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CHUNK_BYTES", 100)
    lines = [f"line {number}" for number in range(1000)]
    (tmp_path / "large.csv").write_text("\ufeff" + "\n".join(lines))
    chunks = files.cut(files.list_files(spark, str(tmp_path), "*.csv"), ".+")
    chunks = sorted(collect_rows(chunks.select("records_before", "first", "records")))
    assert [line for *_, records in chunks for line in records] == lines
    for offset, first_record, records in chunks:
        assert (first_record, records[0]) == (lines[0], lines[offset]) and len(
            records
        ) < 20


def group_records_by_id(run):
    """Map each product ID to its (attributes, file_id, delivered_at) records in delivery order."""
    records_by_id = defaultdict(list)
    catalog_files = sorted(
        run.input("catalog_files"), key=lambda file: (file[2], file[0])
    )
    for file_id, _, delivered_at, text in catalog_files:
        for product_id, *attributes in one_by_one.parse_valid_catalog_records(text):
            if product_id is not None:
                records_by_id[product_id].append((attributes, file_id, delivered_at))
    return records_by_id


@parametrize_job_runs("catalog_attribute_history")
def test_catalog_attribute_history(run):
    expected = []
    for product_id, records in group_records_by_id(run).items():
        changes = [
            next(group) for _, group in groupby(records, key=lambda record: record[0])
        ]
        ends = [ts for *_, ts in changes[1:]] + [OPEN_END_DT]
        for version, ((attributes, _, ts), end) in enumerate(
            zip(changes, ends), start=1
        ):
            expected.append(
                (
                    product_id,
                    version,
                    *attributes,
                    format_timestamp(ts + SECOND),
                    format_timestamp(end),
                )
            )
    assert_same_rows(run.rows, expected)


@parametrize_job_runs("stream_catalog_upsert")
def test_stream_catalog_upsert(run):
    latest = {
        product_id: records[-1]
        for product_id, records in group_records_by_id(run).items()
    }
    expected = [
        (key, *attributes, file_id) for key, (attributes, file_id, _) in latest.items()
    ]
    assert_same_rows(run.rows, expected)


@parametrize_job_runs("price_catalog_timeline")
def test_price_catalog_timeline(run):
    price_events = defaultdict(list)
    catalog_events = defaultdict(list)
    for seq, name, price, ts, _ in set(run.input("price_changes")):
        price_events[name].append((ts, seq, (seq, price)))
    for file_id, _, ts, text in run.input("catalog_files"):
        for position, (_, category_id, title, price) in enumerate(
            one_by_one.parse_valid_catalog_records(text)
        ):
            catalog_events[title].append(
                (ts, (file_id, position), (file_id, category_id, price))
            )

    def build_versions(events):
        events = sorted(events)
        ends = [ts for ts, *_ in events[1:]] + [OPEN_END_DT]
        return [
            (values, ts + SECOND, end) for (ts, _, values), end in zip(events, ends)
        ]

    expected = [
        (
            name,
            *change,
            *record,
            format_timestamp(max(price_start, catalog_start)),
            format_timestamp(min(price_end, catalog_end)),
        )
        for name in price_events.keys() - {None}
        for change, price_start, price_end in build_versions(price_events[name])
        for record, catalog_start, catalog_end in build_versions(catalog_events[name])
        if max(price_start, catalog_start) <= min(price_end, catalog_end)
    ]
    assert_same_rows(run.rows, expected)
