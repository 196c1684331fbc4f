from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from chronoshelf.llm import jobs, quality
from tests.llm import corpus
from tests.llm.corpus import generate_text, words_of
from tests.support.frames import assert_same_rows, create_df, collect_rows


def compute_expected_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@pytest.mark.parametrize("size", [500, 0], ids=["odd", "empty"])
def test_metrics_match_reference_implementation(spark, tmp_path, size):
    rng, fragments = Random(9), [
        "a ",
        "a ",
        "A ",
        "b\n",
        "b\r\n",
        "\n",
        "é#😀 ",
        "<|>\t",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(size)]
    rows = corpus.assign_doc_ids([*corpus.EDGE_CASE_TEXTS, *texts][:size])
    result = collect_rows(
        jobs.host_quality(spark, corpus.write_documents(spark, tmp_path, rows))
    )
    assert_same_rows(
        [row[:7] for row in result],
        [(doc_id, *compute_expected_metrics(t)) for doc_id, t in rows],
    )
    assert not any(
        failed and is_kept for failed, is_kept in (row[6:8] for row in result)
    )


def test_host_filter_drops_large_low_quality_host_but_keeps_small_one(
    spark, either_plan
):
    # (good, bad) page counts for each synthetic host.
    hosts = {f"fine{n}.example": (28, n % 4) for n in range(30)}
    hosts |= {"spam.example": (40, 160), "tiny.example": (1, 2), None: (1, 50)}
    good_text = generate_text("good", 30)
    bad_text = " | ".join(generate_text("menu", 30).split())
    rows = [
        (host and f"https://WWW.{host}/page", text)
        for host, (num_good, num_bad) in hosts.items()
        for text in [good_text] * num_good + [bad_text] * num_bad
    ]
    docs = corpus.add_conflicting_columns(
        create_df(spark, "url STRING, text STRING", rows)
    )
    metrics_df = quality.add_quality_metrics(docs.withColumn("kept", lit(0)))
    flagged_df = quality.apply_quality_rules(metrics_df, quality.url_host("url"))
    result = corpus.check_and_drop_conflicting_columns(
        flagged_df.drop(*quality.QUALITY_METRICS)
    )
    assert_same_rows(
        [
            (url, text, *failed_rules, is_kept)
            for url, text, failed_rules, _, _, is_kept in result
        ],
        [
            (
                (url, text, "symbols", False)
                if text == bad_text
                else (url, text, "spam" not in (url or ""))
            )
            for url, text in rows
        ],
    )


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = Random(3)
    sizes = [rng.randint(1, 60) for _ in range(5000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    prior = quality.BetaPrior.fit(
        create_df(spark, "documents BIGINT, failures BIGINT", hosts)
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.15)
