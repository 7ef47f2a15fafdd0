"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

# Column names the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "order",
    "row_hash",
    "size",
    "words",
    "node",
    "rank",
    "lot",
    "a.b",
    "c`d",
)

PYTHON_NODES = "EvalPython|InPandas|InArrow|ExistingRDD"


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples."""
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of `CONFLICTING_COLUMNS` as a literal column containing its own name."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def prose(rng: Random, num_words: int, vocab_size: int = 10**6) -> list[str]:
    """Generate a list of `num_words` random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def connect_corpus_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view of the data directory's documents."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection
