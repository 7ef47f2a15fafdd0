"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir`
is the data directory, containing `documents` and the `labels` that identify the trusted ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm import queries
from tillhouse.llm.line_dedup import drop_duplicate_lines
from tillhouse.llm.mixing import cyclic_weights, mix_sources
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.quality import keep_quality
from tillhouse.sources.scratch import workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or rejected by the quality model."""
    return keep_quality(docs, queries.fit_quality_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents that lose all their words."""
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster; a document with no words is its own cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, preserving its id; drop documents with no words."""
    return mix_sources(docs, cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece, with its assigned sequence and offset."""
    return pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet.

    Return the output of `pack_sequences`, which is empty if no document reaches that stage.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with workspace(spark, "corpus") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)
