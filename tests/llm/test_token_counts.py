import os
from functools import cache
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import trim

from chronoshelf.llm import jobs
from chronoshelf.llm.token_counts import Tokenizer, count_tokens
from tests.llm import corpus
from tests.llm.corpus import TEXTS_SCHEMA
from tests.support.frames import assert_same_rows, create_df

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


@cache
def library_count(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(model.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_counts_match_full_text_tokenization_for_any_whitespace(name):
    fragments = [*"    \n\t\r\x0b\x1c\x7f\x85\xa0   　​'sé1.я€😀\x00"]
    fragments += ["<|endoftext|>", "'ll", "the"]
    rng = Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    counts = Tokenizer.load(name).counter()(pa.array(texts))
    assert counts.tolist() == list(map(library_count(name), texts))


def test_encodes_and_stores_only_distinct_cache_misses(spark, workspace, either_plan):
    cache_dir = workspace.folder("cache")

    def assert_counts_and_cache_size(name, rows, cache_size, **options):
        docs = corpus.add_conflicting_columns(create_df(spark, TEXTS_SCHEMA, rows))
        result = count_tokens(docs, Tokenizer.load(name), cache_dir, **options)
        expected = [
            (doc_id, text, library_count(name)(text and text.strip()))
            for doc_id, text in rows
        ]
        assert_same_rows(corpus.check_and_drop_conflicting_columns(result), expected)
        assert spark.read.parquet(cache_dir).count() == cache_size

    rows = [(1, "tea time")] * 30 + [(2, "tea time"), (None, "jam"), (3, None), (4, "")]
    assert_counts_and_cache_size(BYTES, rows, cache_size=3)
    assert_counts_and_cache_size(
        BYTES, [*rows, (5, "new"), (6, "  jam ")], cache_size=4, normalise=trim
    )
    assert_counts_and_cache_size(PIECES, rows, cache_size=7)


@pytest.mark.parametrize("texts", [corpus.EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_job_counts_tokens_without_truncation(spark, tmp_path, texts):
    rows = corpus.assign_doc_ids(texts)
    reference_count = library_count(BYTES)
    assert_same_rows(
        jobs.token_counts(spark, corpus.write_documents(spark, tmp_path, rows)),
        [
            (
                doc_id,
                len((text or "").encode()),
                reference_count(text),
                reference_count(text) > 1024,
            )
            for doc_id, text in rows
        ],
    )
