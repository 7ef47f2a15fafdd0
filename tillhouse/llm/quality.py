"""Score document quality using heuristic rules and similarity to trusted text.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams,
as in Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023).
Here it is normalized by document length and compared to a threshold rather than used for sampling.
Fitting shuffles one count per bucket per task; scoring requires no shuffle.
"""

from collections.abc import Callable
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.documents import (
    pack_rows,
    constant_array,
    or_empty,
    unpack_rows,
    split_words,
)
from tillhouse.operators.lookup import lookup_join

WINDOW_WORDS = 5

# The low bits of a window hash store its start position. Any string's word count fits in them.
_WINDOW_START_MASK = (1 << 30) - 1

# Weights are integer thousandths of a nat, so totals do not depend on summation order.
_UNITS_PER_NAT = 1000


class NgramModel(NamedTuple):
    """Per-bucket log ratios of target to raw probability, in thousandths of a nat."""

    weights: list[int]

    def score(self, token_hashes: Column) -> Column:
        """Return a text's mean n-gram log ratio from its token hashes, or 0 if it has no tokens."""
        weight_table = constant_array(self.weights)

        def get_ngram_weight(token_hash: Column, position: Column) -> Column:
            unigram, bigram = _ngram_buckets(
                token_hash, get(token_hashes, position + 1), len(self.weights)
            )
            return weight_table[unigram] + weight_table[bigram]

        total = aggregate(
            transform(token_hashes, get_ngram_weight),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        return total / _UNITS_PER_NAT / greatest(2 * size(token_hashes), lit(1))


def tokenize(text: Column | str) -> Column:
    """Split text into words and ASCII punctuation runs, keeping case to detect all-caps text."""
    return regexp_extract_all(or_empty(text), lit(r"[^\s\p{Punct}]+|\p{Punct}+"), 0)


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (doc_id, text) for documents labelled good and never labelled bad or toxic."""
    trust_flags_df = labels.groupBy("doc_id").agg(
        ((F.min("quality") == 1) & ~F.max("toxic").eqNullSafe(1)).alias("trusted")
    )
    trusted_ids_df = trust_flags_df.filter("trusted").select("doc_id")
    return lookup_join(
        docs.select("doc_id", "text"), trusted_ids_df, "doc_id", ["text"], "left_semi"
    )


def fit_ngram_model(
    target_df: DataFrame,
    raw_df: DataFrame,
    bucket_bits: int = 14,
    smoothing: float = 1.0,
) -> NgramModel:
    """Fit a model on the `text` n-grams of both corpora, hashed into 2 ** `bucket_bits` buckets.

    The target distribution is smoothed towards the raw one with `smoothing` pseudocounts per
    bucket, so rare n-grams get negligible weight and an empty target corpus gives all-zero weights.
    """
    n_buckets = 1 << bucket_bits
    target_counts = _count_ngrams_per_bucket(target_df, n_buckets)
    raw_counts = _count_ngrams_per_bucket(raw_df, n_buckets)
    n_target = sum(target_counts)
    n_raw = sum(raw_counts)
    prior = smoothing * n_buckets
    weights = []
    for target_count, raw_count in zip(target_counts, raw_counts):
        raw_prob = (raw_count + 1) / (n_raw + n_buckets)
        target_prob = (target_count + prior * raw_prob) / (n_target + prior)
        weights.append(round(_UNITS_PER_NAT * log(target_prob / raw_prob)))
    return NgramModel(weights)


def score_quality(
    docs: DataFrame,
    model: NgramModel,
    min_score: float = -0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add quality metrics, a `score` and a `kept` flag computed from each row's full `text`.

    - n_words, word_chars: number of words split on ASCII whitespace, and their total code points
    - n_symbols: number of characters in `#*$%&|<>`
    - n_dup_lines: number of non-blank lines that duplicate an earlier line
    - n_repeat_words: number of words in five-word windows that occur more than once
    - base_failed: the text has too few words or too many repeated words
    - kept: not `base_failed`, and the score is at least `min_score` nats per n-gram

    Typical text scores about 0 at any corpus size, so the threshold does not drop a fixed fraction.
    Null text is treated as empty and fails. Rows are scored independently, ignoring other columns.
    """
    text, words = or_empty("row.text"), col("words")
    parsed_df = pack_rows(docs).select(
        "row",
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    parsed_df = parsed_df.withColumn(
        "windows", _bind_once(transform(words, crc32), _hash_windows)
    )
    parsed_df = parsed_df.withColumn(
        "windows", when(size("windows") > 1, sort_array("windows"))
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": coalesce(
            _count_repeated_words(words, col("windows")), lit(0)
        ),
    }
    metric_columns = [value.cast("long").alias(name) for name, value in metrics.items()]
    metric_columns.append(
        _bind_once(transform(tokenize(text), crc32), model.score).alias("score")
    )
    # Emit the metrics from a generator so they are computed once even if a filter references them.
    metrics_df = parsed_df.select("row", inline(array(struct(*metric_columns))))

    n_words = col("n_words")
    fails_heuristics = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return unpack_rows(
        metrics_df,
        **{name: name for name in metrics},
        base_failed=fails_heuristics,
        kept=~fails_heuristics & (col("score") >= min_score),
        score="score",
    )


def keep_quality(docs: DataFrame, model: NgramModel, **thresholds: float) -> DataFrame:
    """Return the input rows that pass `score_quality`, unchanged."""
    wrapped_df = docs.select(struct("*").alias("document"), "text")
    return (
        score_quality(wrapped_df, model, **thresholds)
        .filter("kept")
        .select("document.*")
    )


def _ngram_buckets(
    token_hash: Column, next_hash: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets. A null `next_hash` marks the end of the text."""
    bigram_hash = shiftright(token_hash, 12).bitwiseXOR(coalesce(next_hash, lit(0)))
    return token_hash.bitwiseAND(n_buckets - 1), bigram_hash.bitwiseAND(n_buckets - 1)


def _count_ngrams_per_bucket(docs: DataFrame, n_buckets: int) -> list[int]:
    tokens_df = docs.select(tokenize("text").alias("tokens"))
    exploded_df = tokens_df.select(
        "tokens", posexplode_outer("tokens").alias("at", "token")
    )
    bucket_columns = _ngram_buckets(
        crc32("token"), crc32(get("tokens", col("at") + 1)), n_buckets
    )
    ngrams_df = exploded_df.filter("token IS NOT NULL").select(
        explode(array(*bucket_columns)).alias("bucket")
    )
    counts = dict(ngrams_df.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often a lambda references it."""
    return transform(array(value), lambda x: func(x))[0]


def _hash_windows(word_hashes: Column) -> Column:
    """Encode each window as a long: hash in the high bits, start position in the low bits."""

    def hash_window(last_hash: Column, start: Column) -> Column:
        window_hash = shiftleft(last_hash, 30)
        for offset in range(WINDOW_WORDS - 1):
            word_hash = word_hashes[start + offset if offset else start]
            window_hash = window_hash.bitwiseXOR(shiftleft(word_hash, 31 + offset))
        return coalesce(window_hash.bitwiseOR(start), lit(0))

    return transform(F.slice(word_hashes, WINDOW_WORDS, size(word_hashes)), hash_window)


def _find_adjacent_duplicates(
    sorted_array: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements of a sorted array that match an adjacent one. Some may appear twice."""
    pairs = zip_with(
        sorted_array,
        F.slice(sorted_array, 2, array_size(sorted_array)),
        lambda left, right: when(is_match(left, right), array(left, right)),
    )
    return flatten(array_compact(pairs))


def _count_repeated_words(words: Column, sorted_windows: Column) -> Column:
    """Count words in repeated windows, building and comparing text only where hashes match."""

    def decode_window(window: Column) -> Column:
        start = window.bitwiseAND(_WINDOW_START_MASK).cast("int")
        text = array_join(
            array(*(words[start + offset] for offset in range(WINDOW_WORDS))), " "
        )
        return struct(text.alias("text"), start.alias("at"))

    candidates = _find_adjacent_duplicates(
        sorted_windows,
        lambda a, b: a.bitwiseOR(_WINDOW_START_MASK) == b.bitwiseOR(_WINDOW_START_MASK),
    )
    texts = sort_array(transform(array_distinct(candidates), decode_window))
    duplicates = _bind_once(
        texts,
        lambda sorted_texts: _find_adjacent_duplicates(
            sorted_texts, lambda a, b: a.text == b.text
        ),
    )
    positions = transform(
        array_distinct(duplicates.at),
        lambda start: sequence(start, start + WINDOW_WORDS - 1),
    )
    return array_size(array_distinct(flatten(positions)))
