"""Tests for quality scoring. The low-quality texts are synthetic and deliberately corrupted."""

import re
from collections import Counter
from math import log
from random import Random
from string import punctuation
from zlib import crc32

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    PYTHON_NODES,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm.quality import (
    NgramModel,
    fit_ngram_model,
    score_quality,
    keep_quality,
    select_trusted_documents,
)
from tillhouse.llm.queries import document_quality, read_corpus_table

NEUTRAL_MODEL = NgramModel([0])


def figures_of(text):
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
    dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_python_reference_on_edge_case_texts(spark):
    rng = Random(10)
    fragments = ["a ", "a ", "b ", "\n", "#<𝄞\N{NO-BREAK SPACE}", "\x0b", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " \n \n", "a " * 5, "a " * 6, " ".join(prose(rng, 100_000, 12))]
    scored = score_quality(make_documents(spark, enumerate(texts)), NEUTRAL_MODEL).drop(
        "text", "score"
    )
    expected_metrics = map(figures_of, texts)
    assert collect_sorted(scored) == [
        (n, *metrics, not metrics[-1]) for n, metrics in enumerate(expected_metrics)
    ]
    assert not re.search(f"{PYTHON_NODES}|Exchange", get_physical_plan(scored))


def test_scores_are_mean_log_ratios_of_smoothed_bucket_probabilities(spark):
    good_texts = ["the cat sat, the dog ran.", "a dog sat"]
    bad_texts = ["BUY!! NOW!! the cat", "", None]
    punct = re.escape(punctuation)

    def hash_to_buckets(*texts):
        for text in texts:
            hashes = [
                crc32(t.encode())
                for t in re.findall(f"[^ {punct}]+|[{punct}]+", text or "")
            ]
            for token_hash, next_hash in zip(hashes, [*hashes[1:], 0]):
                yield from (token_hash % 64, (token_hash >> 12 ^ next_hash) % 64)

    target = Counter(hash_to_buckets(*good_texts))
    raw = Counter(hash_to_buckets(*good_texts, *bad_texts))

    def log_ratio(bucket):
        raw_prob = (raw[bucket] + 1) / (raw.total() + 64)
        return log((target[bucket] + 64 * raw_prob) / (target.total() + 64) / raw_prob)

    docs = make_documents(spark, enumerate(good_texts + bad_texts))
    model = fit_ngram_model(docs.filter("doc_id < 2"), docs, bucket_bits=6)
    for doc in score_quality(docs, model).collect():
        ratios = list(map(log_ratio, hash_to_buckets(doc.text)))
        assert doc.score == pytest.approx(sum(ratios) / max(1, len(ratios)), abs=1e-3)
    assert set(fit_ngram_model(make_documents(spark, []), docs).weights) == {0}


def test_model_predicts_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_ngram_model(
        select_trusted_documents(docs, labels.filter("doc_id % 2 = 0")), docs
    )
    scored = score_quality(docs, model).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates_df = (
        scored.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rates = dict(collect_sorted(keep_rates_df))
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_only_unanimous_labels_are_trusted(spark):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 1, 0),
        (4, 0, 0),
        (5, None, 0),
    ]
    labels = make_df(
        spark, "doc_id long, quality int, toxic int", [*label_rows, (None, 1, 0)]
    )
    docs = make_documents(spark, [(doc_id, "") for doc_id in (None, *range(7))])
    assert collect_sorted(select_trusted_documents(docs, labels)) == [(1, ""), (2, "")]


def test_filter_returns_passing_rows_unchanged(spark):
    rows = [(None, " ".join("abcdefghij"))] * 2
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (1, None)])
    ).withColumn("kept", lit(7))
    filtered = keep_quality(docs, NEUTRAL_MODEL)
    assert collect_sorted(filtered) == [(*row, *CONFLICTING_COLUMNS, 7) for row in rows]


def test_query_returns_metrics_for_every_document(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents").collect()
    actual = collect_sorted(document_quality(spark, small_dir).drop("kept", "score"))
    assert actual == sorted((doc.doc_id, *figures_of(doc.text)) for doc in docs)
