from itertools import combinations
from random import Random

from pyspark.sql.functions import col, explode, expr, length, xxhash64

from chronoshelf.llm import crowded_buckets, line_dedup
from chronoshelf.llm.crowded_buckets import find_large_bucket_pairs
from chronoshelf.llm.line_dedup import dedupe_lines
from chronoshelf.llm.minhash import MinHash
from chronoshelf.session import overriding
from tests.llm import corpus
from tests.llm.corpus import TEXTS_SCHEMA, replace_random_words, generate_text
from tests.support.frames import assert_same_rows, create_df, collect_rows
from tests.support.scans import (
    count_all_shuffled_rows,
    count_scanned_rows,
    count_shuffled_rows_by_key,
)


def jaccard_similarity(a: set, b: set) -> float:
    return len(a & b) / (len(a) + len(b) - len(a & b))


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def deduplicate_lines_brute_force(rows: list[tuple]) -> list[tuple]:
    documents = sorted(set(rows), key=lambda row: (row[0] is not None, row[0]))
    shingle_sets = {
        (doc_index, position): shingles(line)
        for doc_index, (_, text) in enumerate(documents)
        for position, line in enumerate((text or "").split("\n"))
        if corpus.words_of(line)
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    roots = corpus.find_connected_components(shingle_sets, edges)
    expected = []
    for doc_id, text in rows:
        doc_index, lines = documents.index((doc_id, text)), (
            [] if text is None else text.split("\n")
        )
        line_keys = [(doc_index, position) for position in range(len(lines))]
        retained_lines = [
            line for key, line in zip(line_keys, lines) if roots.get(key, key) == key
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected


def test_keeps_first_line_of_each_near_duplicate_cluster(spark):
    template = generate_text("template", 90)
    chain = [generate_text("chain", 60)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = [
        f"Accept all cookies\n{generate_text(i, 12)}\n\n{replace_random_words(template, i, i % 7)}"
        for i in range(60)
    ]
    rows = corpus.assign_doc_ids(
        [*texts, *chain[::2], "\n".join(chain[1::2]), *corpus.EDGE_CASE_TEXTS]
    )
    rows += [rows[1], (None, f"{generate_text(3, 12)}\nno id")]
    # Single-row bands make even low-similarity pairs candidates, so buckets span several clusters.
    docs = corpus.add_conflicting_columns(create_df(spark, TEXTS_SCHEMA, rows))
    result = dedupe_lines(docs, MinHash(bands=10, rows=1))
    assert_same_rows(
        corpus.check_and_drop_conflicting_columns(result),
        deduplicate_lines_brute_force(rows),
    )


def test_default_bands_have_high_recall_and_no_false_positives_near_threshold(spark):
    lines = [generate_text(i, 24 + i % 24) for i in range(600)]
    pairs = [(line, replace_random_words(line, line, 1)) for line in lines]
    similar_ids = {
        doc_id
        for doc_id, pair in enumerate(pairs)
        if jaccard_similarity(*map(shingles, pair)) >= 0.8
    }
    docs = create_df(
        spark, TEXTS_SCHEMA, corpus.assign_doc_ids(list(map("\n".join, pairs)))
    )
    result = dedupe_lines(docs)
    detected_ids = {
        doc_id
        for (doc_id,) in collect_rows(result.where("n_removed = 1").select("doc_id"))
    }
    assert 100 < len(similar_ids) < 500
    assert detected_ids <= similar_ids and len(detected_ids) >= 0.98 * len(similar_ids)


def test_bitmap_filter_prunes_dissimilar_pairs_without_false_negatives(spark):
    lines = [generate_text(i, 10 + i % 200) for i in range(400)]
    pairs = [
        (line, replace_random_words(line, line, 1 + len(line) % 9)) for line in lines
    ]
    pairs += [("é", "é"), ("ab" * 9, "ab" * 900)]
    minhash, sides = MinHash(), []
    for side, texts in zip("ab", zip(*pairs)):
        texts = create_df(spark, TEXTS_SCHEMA, corpus.assign_doc_ids(list(texts)))
        sides.append(
            texts.join(minhash.bitmaps(texts), "doc_id").toDF(
                "doc_id", side, f"bits_{side}"
            )
        )
    candidates = (
        sides[0]
        .join(sides[1], "doc_id")
        .where(minhash.may_be_similar(*"ab", "bits_a", "bits_b"))
    )
    candidate_ids = {doc_id for (doc_id,) in collect_rows(candidates.select("doc_id"))}
    similarities = {
        doc_id: jaccard_similarity(*map(shingles, pair))
        for doc_id, pair in enumerate(pairs)
    }
    similar_ids = {doc_id for doc_id, value in similarities.items() if value >= 0.8}
    dissimilar_ids = {doc_id for doc_id, value in similarities.items() if value < 0.7}
    assert len(similar_ids) > 50 and similar_ids <= candidate_ids
    assert len(dissimilar_ids & candidate_ids) < len(dissimilar_ids) / 10


def test_large_bucket_yields_all_similar_pairs_with_few_false_positives(spark):
    template = generate_text("pattern", 24)
    variants = [replace_random_words(template, seed, 2) for seed in range(300)]
    texts = sorted({template, *variants, *(f"{line}!" for line in variants[:40])})
    rows = [
        (0, line_id, 1 + (text == template), line_id, text)
        for line_id, text in enumerate(texts)
    ]
    lines = create_df(
        spark, "bucket LONG, line LONG, copies LONG, set LONG, text STRING", rows
    )
    pairs = find_large_bucket_pairs(
        lines.drop("text"), lines.select("line", "text"), MinHash()
    )
    actual_pairs = {tuple(sorted(pair)) for pair in collect_rows(pairs)}
    shingle_sets = list(map(shingles, texts))
    all_pairs = list(combinations(range(len(texts)), 2))
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    }
    assert len(similar_pairs) >= 40 and similar_pairs <= actual_pairs
    assert len(actual_pairs) < len(all_pairs) / 10


def test_multi_template_bucket_yields_each_cross_cluster_edge_once(spark, monkeypatch):
    monkeypatch.setattr(crowded_buckets, "_BLOCK_LINES", 50, raising=False)
    templates = [generate_text(seed, 80) for seed in range(4)]
    texts = sorted(
        {
            replace_random_words(line, n, 1 + n % 3)
            for line in templates
            for n in range(60)
        }
    )
    cluster_ids = [
        0 if line_id % 5 == 0 else line_id // 2 for line_id in range(len(texts))
    ]
    rows = [
        (0, line_id, 1, cluster_ids[line_id], text)
        for line_id, text in enumerate(texts)
    ]
    lines = create_df(
        spark, "bucket LONG, line LONG, copies LONG, set LONG, text STRING", rows
    )
    pairs = find_large_bucket_pairs(
        lines.drop("text"), lines.select("line", "text"), MinHash()
    )
    expected_edges = {
        tuple(sorted((cluster_a, cluster_b)))
        for (cluster_a, a), (cluster_b, b) in combinations(
            zip(cluster_ids, map(shingles, texts)), 2
        )
        if cluster_a != cluster_b and jaccard_similarity(a, b) >= 0.8
    }
    assert len(expected_edges) > 100
    assert_same_rows([sorted(pair) for pair in collect_rows(pairs)], expected_edges)


def test_finding_shared_buckets_shuffles_each_band_once(spark):
    texts = [generate_text(seed, 30) for seed in range(200)]
    lines = create_df(
        spark, "line LONG, text STRING", list(enumerate([*texts, texts[0]]))
    )
    minhash, actual = MinHash(), []

    def collect_members():
        actual.extend(
            collect_rows(line_dedup._bucket_members(lines, minhash).select("line"))
        )

    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert (
            count_shuffled_rows_by_key(spark, collect_members, by="bucket")
            == 201 * minhash.bands
        )
    assert_same_rows(actual, [(0,), (200,)] * minhash.bands)


def test_drop_singleton_buckets_shuffles_members_once(spark):
    members = create_df(
        spark, "bucket LONG, line LONG", [(line % 290, line) for line in range(300)]
    )
    actual = []

    def collect_members():
        actual.extend(collect_rows(line_dedup._drop_singleton_buckets(members)))

    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert count_all_shuffled_rows(spark, collect_members) == 300
    assert_same_rows(
        actual,
        [(bucket, bucket + offset) for bucket in range(10) for offset in (0, 290)],
    )


def test_computes_one_signature_per_distinct_line_and_scans_documents_twice(
    spark, workspace, monkeypatch
):
    original_sign = MinHash.sign
    sign_inputs = []
    actual = []

    def sign_spy(minhash, lines):
        sign_inputs.append(lines)
        return original_sign(minhash, lines)

    monkeypatch.setattr(MinHash, "sign", sign_spy)
    rows = corpus.assign_doc_ids(
        [
            f"Accept all cookies\n{generate_text(doc_id % 10, 20)}"
            for doc_id in range(30)
        ]
    )
    docs = workspace.store("documents", create_df(spark, TEXTS_SCHEMA, rows))
    num_scanned = count_scanned_rows(
        spark, lambda: actual.extend(collect_rows(dedupe_lines(docs))), "doc_id"
    )
    assert [lines.count() for lines in sign_inputs] == [11]
    assert num_scanned == 2 * len(rows)
    assert_same_rows(actual, deduplicate_lines_brute_force(rows))


def test_signatures_use_minimum_unsigned_product_in_ansi_mode(spark):
    lines = create_df(
        spark,
        TEXTS_SCHEMA,
        corpus.assign_doc_ids([generate_text(seed, 20) for seed in range(20)]),
    )
    minhash = MinHash(bands=1, rows=1, bins=1)
    multiplier = Random(0).getrandbits(31) | 1
    bands = expr(
        f"array(xxhash64(min(((shingle & 4294967295) * {multiplier}) & 4294967295)))"
    )
    with overriding(spark, "spark.sql.ansi.enabled", "true"):
        expected = collect_rows(
            minhash.each_shingle(lines).groupBy("doc_id").agg(bands[0])
        )
        assert_same_rows(
            minhash.sign(lines).select("doc_id", explode("bands")), expected
        )
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_keeps_each_distinct_line_once_despite_hash_collisions(spark, monkeypatch):
    original_each_line = line_dedup._each_line

    def hash_lines_by_length(rows, text):
        return original_each_line(rows, text).withColumn(
            "line", xxhash64(length("text"))
        )

    monkeypatch.setattr(line_dedup, "_each_line", hash_lines_by_length)
    rows = corpus.assign_doc_ids(["one\nthree", "two\none", "three\ntwo"])
    assert_same_rows(
        dedupe_lines(create_df(spark, TEXTS_SCHEMA, rows)),
        deduplicate_lines_brute_force(rows),
    )


def test_hot_buckets_detected_by_sampling_keep_their_lines(spark, split_hot_keys):
    variants = [f"{generate_text('template', 60)} {i}" for i in range(40)]
    docs = create_df(
        spark,
        "document LONG, text STRING",
        corpus.assign_doc_ids([*variants, "all alone"]),
    )
    with overriding(spark, "spark.sql.shuffle.partitions", 20):
        lines = line_dedup._lines_with_buckets(docs, col("text"), MinHash())
    assert_same_rows(lines.select("text"), [(text,) for text in [*variants, None]])


def test_no_pair_of_lines_is_verified_twice(spark, monkeypatch):
    original_verify = line_dedup._verify
    verified_pairs = []

    def verify_spy(pairs, *args):
        verified_pairs.extend(
            {frozenset(pair) for pair in collect_rows(pairs) if pair[0] != pair[1]}
        )
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    lines = [generate_text(seed, 40) for seed in range(8)]
    rows = corpus.assign_doc_ids(
        [
            replace_random_words(line, (line, n), n)
            for line in lines
            for n in (0, 1, 4, 6)
        ]
    )
    result = dedupe_lines(
        create_df(spark, TEXTS_SCHEMA, rows), MinHash(bands=10, rows=1)
    )
    assert_same_rows(result, deduplicate_lines_brute_force(rows))
    assert len(verified_pairs) == len(set(verified_pairs)) > len(rows)


def test_drop_singleton_buckets_preserves_hot_and_small_buckets(spark, either_plan):
    shared_rows = [(0, line) for line in range(500)] + [(1, 7), (1, 8)]
    singleton_rows = [(2 + line, line) for line in range(100)]
    members = create_df(spark, "bucket LONG, line LONG", shared_rows + singleton_rows)
    assert_same_rows(line_dedup._drop_singleton_buckets(members), shared_rows)


def test_only_ascii_whitespace_lines_are_exempt_from_deduplication(spark):
    blank = ["", " \t\v\f\r"]
    non_blank = ["\x00", "\x1c", "\x85", "\xa0", "\u3000", " \ta"]
    docs = create_df(
        spark, TEXTS_SCHEMA, corpus.assign_doc_ids(["\n".join(blank + non_blank)] * 2)
    )
    expected = [(0, "\n".join(blank + non_blank), 8, 0), (1, "\n".join(blank), 8, 6)]
    assert_same_rows(dedupe_lines(docs), expected)


def test_deduplicates_repetitive_lines_and_lines_without_spaces(spark):
    cjk_text = "".join(chr(0x4E00 + i * 7) for i in range(200))
    texts = [
        "=" * 40,
        "=" * 4000,
        "buy now " * 5,
        "buy now " * 900,
        cjk_text,
        cjk_text[3:] + "😀",
    ]
    result = dedupe_lines(create_df(spark, TEXTS_SCHEMA, corpus.assign_doc_ids(texts)))
    assert_same_rows(
        result.select("doc_id", "n_removed"),
        [(doc_id, doc_id % 2) for doc_id in range(6)],
    )


def test_empty_input_returns_empty_result(spark):
    result = dedupe_lines(create_df(spark, TEXTS_SCHEMA, []))
    assert (
        result.columns == ["doc_id", "text", "n_lines", "n_removed"]
        and result.isEmpty()
    )
