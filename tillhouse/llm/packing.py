"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Spark counts the pieces by length, `packing_plan` converts the counts to packing patterns, and Spark
assigns each piece to a pattern slot of the same length. Because the plan is global, packing
efficiency does not degrade as the number of partitions grows.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.llm.documents import pack_rows, constant_array, unpack_rows
from tillhouse.llm.packing_plan import PackingPattern, plan_sequences
from tillhouse.operators.ordered import with_running_totals
from tillhouse.sources.extracts import create_local_dataframe
from tillhouse.sources.scratch import materialize

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "places",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces whose `length` is between 1 and `capacity`.

    Pieces in a sequence are contiguous from offset 0. Pieces of equal length are assigned in row
    hash order, so the result is deterministic and each duplicate row gets its own slot. Nulls in
    other columns have no effect, and empty input produces empty output.
    """
    ranking_columns = {
        "length": col("row.length").cast("long"),
        "lot": xxhash64(to_json("row")),
    }
    materialized_df = materialize(pack_rows(pieces).withColumns(ranking_columns))
    length_counts = dict(materialized_df.groupBy("length").count().collect())
    # Each pattern exhausts a length, so there are a few runs per length regardless of corpus size.
    runs_df = create_local_dataframe(
        pieces.sparkSession,
        _iter_placement_runs(plan_sequences(length_counts, capacity)),
        StructType([StructField(name, LongType()) for name in _RUN_COLUMNS]),
    )
    slot_index = col("rank") - col("first_rank")
    joined_df = (
        _rank_within_length(materialized_df, length_counts)
        .join(broadcast(runs_df), "length")
        .withColumn("place", slot_index)
    )
    return unpack_rows(
        joined_df.filter("place >= 0 AND place < places"),
        sequence_id=expr("first_sequence + place div per_sequence"),
        offset=expr("first_offset + place % per_sequence * length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(
    pieces: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Rank the n pieces of each length by `lot`, sorting in sqrt(n) buckets of sqrt(n) rows."""
    buckets_per_length = [
        isqrt(length_counts.get(length, 1))
        for length in range(max(length_counts, default=0) + 1)
    ]
    normalized_hash = col("lot") / 2.0**64 + 0.5
    bucket = floor(normalized_hash * constant_array(buckets_per_length)[col("length")])
    return with_running_totals(pieces, ["length"], "lot", bucket, {"rank": lit(1)})


def _iter_placement_runs(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the rank range and its target slots for each length in each pattern."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            n_slots = per_sequence * pattern.sequences
            yield dict(
                zip(
                    _RUN_COLUMNS,
                    (
                        length,
                        assigned_counts[length] + 1,
                        n_slots,
                        per_sequence,
                        sequence_id,
                        offset,
                    ),
                )
            )
            assigned_counts[length] += n_slots
            offset += per_sequence * length
        sequence_id += pattern.sequences
