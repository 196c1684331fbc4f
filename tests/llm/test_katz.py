import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from chronoshelf.llm import jobs
from chronoshelf.llm.katz import KatzModel, good_turing_discounts
from tests.llm import corpus
from tests.llm.corpus import TEXTS_SCHEMA, generate_text
from tests.support.frames import (
    assert_same_rows,
    create_df,
    collect_rows,
    read_table_rows,
)

BEGIN, END = " begin", " end"


def tokens_of(text):
    return (BEGIN, *corpus.words_of(corpus.ascii_lower(text)), END)


class ReferenceKatzModel:
    """In-memory Katz backoff model, implemented directly from the definition."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for end in range(1, len(tokens)):
                for start in range(max(0, end - order + 1), end + 1):
                    self.followers[tokens[start:end]][tokens[end]] += 1
        counts_of_counts = defaultdict(Counter)
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = {
            length: good_turing_discounts(freqs, 5)
            for length, freqs in counts_of_counts.items()
        }
        self.after = cache(self.after)

    def after(self, context):
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        discounted = {
            word: discounts[count] if count <= 5 else count
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        seen_probs = {word: count / total for word, count in discounted.items()}
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        seen_probs, backoff = (
            self.after(context) if context in self.followers else ({}, 1)
        )
        return seen_probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text):
        tokens = tokens_of(text)
        counts = self.followers[()]
        smoothed_total = counts.total() + len(counts) + 1
        contexts = (
            tokens[max(0, end - self.order + 1) : end] for end in range(1, len(tokens))
        )
        return (
            len(tokens) - 1,
            sum(word in counts for word in tokens[1:]),
            sum(math.log10((counts[word] + 1) / smoothed_total) for word in tokens[1:]),
            sum(map(math.log10, map(self.probability, contexts, tokens[1:]))),
        )


def test_total_discount_equals_singleton_mass():
    frequencies = {1: 2000, 2: 500, 3: 220, 4: 120, 5: 80, 6: 50}
    discounted = good_turing_discounts(frequencies, 5)
    assert discounted[1] == pytest.approx((0.5 - 0.15) / 0.85)
    assert sum(
        (n - discounted[n]) * frequencies[n] for n in range(1, 6)
    ) == pytest.approx(2000)
    assert (
        good_turing_discounts({1: 3, 2: 9}, 2)
        == good_turing_discounts({}, 2)
        == [0, 1, 2]
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(spark, workspace, split_hot_keys, order):
    train_rows = corpus.assign_doc_ids(
        [*(generate_text(n, n) for n in range(60)), *corpus.EDGE_CASE_TEXTS]
    )
    train_rows += [train_rows[20], (None, "no id")]
    rows = train_rows + corpus.assign_doc_ids(
        [generate_text(-n, n, 9000) for n in range(30)], first=100
    )
    docs = corpus.add_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, train_rows)
    ).repartition(3)
    KatzModel.train(docs, workspace.folder("model"), order=order)

    model = KatzModel(spark, workspace.folder("model"))
    result = model.score(
        corpus.add_conflicting_columns(create_df(spark, TEXTS_SCHEMA, rows))
    )

    reference = ReferenceKatzModel([text for _, text in train_rows], order)
    assert_same_rows(
        result, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )
    for context in [
        (),
        ("w1",),
        (BEGIN,),
        ("la", "la"),
        ("w1", "w2"),
        ("unknown", "w1"),
    ]:
        words = [*reference.followers[()], "unknown"]
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    texts = {
        doc_id: text for doc_id, text, *_ in read_table_rows(small_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], order=2
    )
    scores = {doc_id: reference.scores(text) for doc_id, text in texts.items()}
    num_train_tokens = reference.followers[()].total()

    result = collect_rows(jobs.katz_scores(spark, small_dir))

    expected = [
        (doc_id, doc_id in held_out, *stats[:2], num_train_tokens, *stats[2:])
        for doc_id, stats in scores.items()
    ]
    assert_same_rows(result, expected)
    assert sum(row[-1] - row[-2] for row in result if row[1]) > 0


def test_train_and_score_handle_empty_inputs(spark, workspace):
    model = KatzModel.train(
        create_df(spark, TEXTS_SCHEMA, []), workspace.folder("model")
    )
    assert_same_rows(
        model.score(create_df(spark, TEXTS_SCHEMA, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )
    assert model.score(create_df(spark, TEXTS_SCHEMA, [])).isEmpty()
