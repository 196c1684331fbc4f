import zlib
from collections import defaultdict
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from chronoshelf.llm import jobs, sharding
from chronoshelf.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import TEXTS_SCHEMA, generate_text
from tests.support.frames import assert_same_rows, create_df, collect_rows


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int):
    """Assert that (shard, slot, size) rows form size-balanced shards with contiguous slots."""
    mean = sum(size for *_, size in assignments) / num_shards
    tolerance = max([mean / 16, *(size for *_, size in assignments)])
    assert {shard for shard, *_ in assignments} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = sorted(row for row in assignments if row[0] == shard)
        assert [slot for _, slot, _ in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(size for *_, size in shard_rows) - mean) <= tolerance


def test_splits_only_hot_keys_across_shards(spark, tmp_path):
    hot_text = generate_text("hot", 30)
    rows = corpus.assign_doc_ids(
        [generate_text(n, n % 60) for n in range(2000)] * 2 + [hot_text] * 2000
    )
    result = collect_rows(
        jobs.shard_assignment(spark, corpus.write_documents(spark, tmp_path, rows))
    )
    assert_balanced_and_contiguous([(row[4], row[5], row[1]) for row in result], 16)
    shards_by_text = defaultdict(set)
    for doc_id, *_, shard, _, _ in result:
        shards_by_text[rows[doc_id][1]].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]


@pytest.mark.parametrize("texts", [corpus.EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_job_reports_size_and_checksum_for_every_document(spark, tmp_path, texts):
    rows = corpus.assign_doc_ids(texts)
    result = collect_rows(
        jobs.shard_assignment(spark, corpus.write_documents(spark, tmp_path, rows))
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw), "bytes", None)
        for doc_id, raw in encoded
    ]
    assert_same_rows([(*row[:4], row[6]) for row in result], expected)
    assert_balanced_and_contiguous([(row[4], row[5], row[1]) for row in result], 16)


def test_skewed_row_sizes_do_not_trigger_resampling(spark):
    docs = create_df(
        spark, "doc_id BIGINT, size BIGINT", [(1, 10**12), (2, 1), (3, 10**12), (4, 1)]
    )
    with patch.object(sharding, "_sample", wraps=sharding._sample) as sample_spy:
        sharded_df = assign_shards(docs, 2, col("doc_id"), col("size"))
    assert sample_spy.call_count == 1
    assert_same_rows(
        sharded_df.drop("size"), [(1, 0, 0), (2, 0, 1), (3, 1, 0), (4, 1, 1)]
    )


def test_written_shards_are_sorted_by_key_despite_duplicate_rows(spark, tmp_path):
    rows = corpus.assign_doc_ids(
        [generate_text(n, 2) for n in range(900)] + ["é", "￮", "😀"] * 30
    )
    rows += [(7, "w1 same")] * 600 + [(None, None)] * 300
    docs = corpus.add_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, rows)
    ).withColumn("shard", lit("old"))
    sharded_df = assign_shards(docs, 5, col("text"), lit(None))
    assignments = corpus.check_and_drop_conflicting_columns(sharded_df)
    assert_same_rows([row[:2] for row in assignments], rows)
    assert_balanced_and_contiguous(
        [(shard, slot, 1) for *_, shard, slot in assignments], 5
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.rglob("*.parquet"))
    texts = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert texts == sorted((text for _, text in rows), key=lambda text: text or "")
