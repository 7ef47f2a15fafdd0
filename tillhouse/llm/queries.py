"""Queries that run the corpus operators on a data directory with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tillhouse.llm.html_extraction import extract_articles
from tillhouse.llm.html_templates import infer_templates
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.mixing import cyclic_weights, plan_mix
from tillhouse.llm.near_dedup import find_near_duplicate_groups
from tillhouse.llm.neighbours import build_index, estimate_probes_for_recall, search
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.quality import (
    NgramModel,
    fit_ngram_model,
    score_quality,
    select_trusted_documents,
)
from tillhouse.llm.secret_scan import PLAIN_PATTERNS, scan_secrets
from tillhouse.llm.tokenizing import tokenize_and_split

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: documents, labels, pages, conversations or embeddings."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fit_quality_model(docs: DataFrame, data_dir: str) -> NgramModel:
    """Fit an n-gram model of trusted documents (per the `labels` table) against all documents."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_ngram_model(select_trusted_documents(docs, labels), docs)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build token pieces with `ids` and `ids_crc32`. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document so they can be redacted before training.

    `spans` lists them as kind:start:end. Matches of the three plain patterns are also counted and
    hashed, to detect when a scanner change alters them.
    """
    scanned_df = scan_secrets(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_PATTERNS
        ),
        sha2(format_spans(filter_spans(*PLAIN_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that duplicate an earlier line, allowing a one-word difference."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, with site boilerplate removed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = extract_articles(pages, infer_templates(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a training sequence and offset, with minimal padding."""
    pieces = build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is suitable for training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality_model(docs, data_dir)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take per document, cycling source weights through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other embeddings for each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    index = build_index(vectors)
    return search(
        index,
        queries,
        NUM_NEIGHBOURS,
        estimate_probes_for_recall(index, queries, NUM_NEIGHBOURS),
    )
