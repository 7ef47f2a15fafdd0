"""Sums and exact distinct counts for multiple groupings in a single scan.

Rows are first reduced to partial aggregates, one per group and counted value. This is a plain
GROUPING SETS aggregation, so hot values are combined before the shuffle and large groups are spread
across all tasks. A second, small aggregation merges the partials. For orders and customers by year:

    year  order  customer  sales          year  orders  customers  sales
    2021  1      -         30
    2021  2      -         5        ->    2021  2       1          35
    2021  -      A         35

Unlike with `count_distinct`, the sums need no extra copy of the input rows. Neither do cube levels:
only the finest-grained partials are computed from the input, and coarser ones are rolled up from
them in the task that holds all partials for the counted value.

Integers are counted with bitmaps: each partial holds one bit for each of 64 consecutive values.
For sequential IDs, such as order IDs, this leaves far fewer rows to shuffle.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, pmod, when, xxhash64
from pyspark.sql.types import IntegralType

from tillhouse.operators.sizing import (
    get_shuffle_partitions,
    repartition_by_keys,
    estimate_task_count,
)

GROUPING_NO = "grouping_no"

_NO_GROUPING_SET = -1

# Partial aggregates are rolled up by bucket. Use enough buckets to balance the hash partitions.
_BUCKETS_PER_TASK = 64

Keys = tuple[str, ...]


class DistinctCount(NamedTuple):
    """A distinct count of a column, optionally counting null as one value.

    `determines` lists columns that are functionally dependent on `column`, such as a customer's
    province. Counts are additive over these, so subtotals across them need no separate partials.
    """

    column: str
    count_null: bool = False
    determines: Collection[str] = ()


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    counts: Mapping[str, DistinctCount],
) -> DataFrame:
    """Group by `keys`, sum each SQL expression in `sums` and compute the distinct `counts`."""
    if not counts:
        return df.groupBy(*keys).agg(
            *(expr(f"sum({sums[name]}) AS {name}") for name in sums)
        )
    return _sum_contributions(
        _compute_contributions(df, {tuple(keys): counts}, sums), keys, sums, counts
    )


def aggregate_groupings(
    df: DataFrame,
    groupings: Mapping[Keys, Mapping[str, DistinctCount]],
    sums: Mapping[str, str],
) -> DataFrame:
    """Compute `aggregate` for multiple groupings, each with its own distinct counts.

    GROUPING_NO is the index of a row's grouping. Keys outside that grouping are null, and counts
    it did not request are 0. Empty input produces no rows, not even a grand total.
    """
    keys = ordered_union(groupings)
    counts = ordered_union(groupings.values())
    return _sum_contributions(
        _compute_contributions(df, groupings, sums), [GROUPING_NO, *keys], sums, counts
    )


def ordered_union(name_lists: Iterable[Iterable[str]]) -> Keys:
    """Return the distinct names in order of first appearance."""
    return tuple(dict.fromkeys(chain(*name_lists)))


def _sum_contributions(
    contributions: DataFrame,
    keys: Sequence[str],
    sums: Iterable[str],
    counts: Iterable[str],
) -> DataFrame:
    return contributions.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in sums),
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts),
    )


def _compute_contributions(
    df: DataFrame,
    groupings: Mapping[Keys, Mapping[str, DistinctCount]],
    sums: Mapping[str, str],
) -> DataFrame:
    """Return partial sums and counts, one row per partial aggregate and grouping that uses it."""
    keys = ordered_union(groupings)
    counts = {
        name: count
        for requested in groupings.values()
        for name, count in requested.items()
    }
    count_columns = sorted({count.column for count in counts.values()})
    int_columns = [
        name
        for name in count_columns
        if isinstance(df.schema[name].dataType, IntegralType)
    ]
    columns = [*keys, *map(_value_column_name, count_columns)]
    measure_sets = [
        _grouping_sets_by_measure(grouping, groupings, sums) for grouping in groupings
    ]
    grouping_sets = list(
        dict.fromkeys(by for sets in measure_sets for by in sets.values())
    )

    input_df = df.selectExpr(
        *keys, *_preaggregation_input_sql(sums, count_columns, int_columns)
    )
    merge_funcs = dict.fromkeys(sums, "sum") | dict.fromkeys(
        map(_bitmap_column_name, int_columns), "bit_or"
    )
    grouped, set_id_sql = _group_by_sets(
        input_df, grouping_sets, keys, columns, merge_funcs
    )
    partials_df = grouped.agg(
        expr(f"{set_id_sql} AS _set"),
        *(expr(f"sum({name}) AS {name}") for name in sums),
        *(
            expr(f"{_distinct_count_sql(counts[name], int_columns)} AS {name}")
            for name in counts
        ),
    )
    set_ids = [
        {name: _grouping_id(by, columns) for name, by in sets.items()}
        for sets in measure_sets
    ]
    return _expand_to_groupings(partials_df, list(groupings), set_ids)


def _group_by_sets(
    df: DataFrame,
    grouping_sets: Sequence[Keys],
    keys: Keys,
    columns: Sequence[str],
    merge_funcs: Mapping[str, str],
) -> tuple[GroupedData, str]:
    """Return the data grouped by each grouping set, and SQL for each group's `_grouping_id`.

    Coarser sets are rolled up from the finest ones when that saves more than one copy of each row.
    `merge_funcs` maps each input column to its pre-aggregation function. Any `columns` not in
    `keys` are counted values. A set without one may yield several groups whose sums must be added.
    """
    finest_sets = [
        by
        for by in grouping_sets
        if not any(set(by) < set(other) for other in grouping_sets)
    ]
    if len(grouping_sets) - len(finest_sets) < 2:
        return (
            df.groupingSets([list(by) for by in grouping_sets], *columns),
            "grouping_id()",
        )

    partials_df = df.groupingSets([list(by) for by in finest_sets], *columns).agg(
        expr("grouping_id() AS _fine"),
        *(expr(f"{func}({name}) AS {name}") for name, func in merge_funcs.items()),
    )
    rollup_ids = defaultdict(list)
    for by in grouping_sets:
        source = next(other for other in finest_sets if set(by) <= set(other))
        rollup_ids[_grouping_id(source, columns)].append(_grouping_id(by, columns))
    cases = " ".join(
        f"WHEN {source} THEN array({_to_sql_list(ids)})"
        for source, ids in rollup_ids.items()
    )
    masked_columns = [
        f"if((_coarse & {1 << bit}) = 0, {column}, NULL) AS {column}"
        for bit, column in enumerate(reversed(columns))
    ]
    rollup_keys = ["_coarse"]
    if value_columns := [column for column in columns if column not in keys]:
        partials_df = _repartition_by_bucket(
            partials_df, keys, value_columns, copies=max(map(len, rollup_ids.values()))
        )
        rollup_keys.append("_lot")
    rollup_df = partials_df.selectExpr(
        "*", f"explode(CASE _fine {cases} END) AS _coarse"
    )
    return (
        rollup_df.selectExpr(*rollup_keys, *masked_columns, *merge_funcs).groupBy(
            *rollup_keys, *columns
        ),
        "_coarse",
    )


def _repartition_by_bucket(
    partials_df: DataFrame, keys: Keys, value_columns: Sequence[str], copies: int
) -> DataFrame:
    """Repartition the finest partials by hash bucket (`_lot`) so their `copies` need no shuffle.

    All partials for a counted value share a bucket, with at most one per group. Partials from a
    grouping set without a distinct count are bucketed by their keys.
    """
    num_tasks = estimate_task_count(partials_df)
    num_tasks = num_tasks and num_tasks * copies
    num_buckets = (
        num_tasks or get_shuffle_partitions(partials_df.sparkSession)
    ) * _BUCKETS_PER_TASK
    value_mask = (1 << len(value_columns)) - 1
    has_no_count = expr(f"(_fine & {value_mask}) = {value_mask}")
    bucket_hash = when(has_no_count, xxhash64("_fine", *keys)).otherwise(
        xxhash64(*value_columns)
    )
    return repartition_by_keys(
        partials_df.withColumn("_lot", pmod(bucket_hash, lit(num_buckets))),
        num_tasks,
        "_lot",
    )


def _expand_to_groupings(
    partials_df: DataFrame,
    groupings: Sequence[Keys],
    set_ids: Sequence[Mapping[str, int]],
) -> DataFrame:
    """Emit each partial once per grouping using its `_set`, with that grouping's keys and measures.

    For each grouping, `set_ids` maps every measure to the grouping set it is read from.
    """
    groupings_by_set = defaultdict(list)
    for index, measure_set_ids in enumerate(set_ids):
        for set_id in set(measure_set_ids.values()):
            groupings_by_set[set_id].append(index)
    cases = " ".join(
        f"WHEN {set_id} THEN array({_to_sql_list(groupings_by_set[set_id])})"
        for set_id in groupings_by_set
    )

    def build_key_sql(key: str) -> str:
        grouping_indexes = _to_sql_list(
            index for index, grouping in enumerate(groupings) if key in grouping
        )
        return f"if({GROUPING_NO} IN ({grouping_indexes}), {key}, NULL) AS {key}"

    def build_measure_sql(name: str) -> str:
        source_ids = _to_sql_list(
            measure_set_ids.get(name, _NO_GROUPING_SET) for measure_set_ids in set_ids
        )
        return f"if(_set = array({source_ids})[{GROUPING_NO}], {name}, NULL) AS {name}"

    return partials_df.selectExpr(
        "*", f"explode(CASE _set {cases} END) AS {GROUPING_NO}"
    ).selectExpr(
        GROUPING_NO,
        *map(build_key_sql, ordered_union(groupings)),
        *map(build_measure_sql, ordered_union(set_ids)),
    )


def _grouping_sets_by_measure(
    grouping: Keys,
    groupings: Mapping[Keys, Mapping[str, DistinctCount]],
    sums: Iterable[str],
) -> dict[str, Keys]:
    """Map each sum and count of a grouping to the grouping set of its partial aggregates."""
    count_sets = {}
    for name, count in groupings[grouping].items():
        allowed_keys = {*grouping, *count.determines}
        finest_keys = max(
            (keys for keys in groupings if set(grouping) <= set(keys) <= allowed_keys),
            key=len,
        )
        count_sets[name] = (*finest_keys, _value_column_name(count.column))
    # Each row belongs to exactly one partial per grouping set, so sums can reuse a count's set.
    return {
        **dict.fromkeys(sums, next(iter(count_sets.values()), grouping)),
        **count_sets,
    }


def _preaggregation_input_sql(
    sums: Mapping[str, str], count_columns: Iterable[str], int_columns: Collection[str]
) -> Iterator[str]:
    """Yield SQL for sum and count inputs, encoding integers as a 64-value block and a bit mask."""
    for name, expression in sums.items():
        yield f"{expression} AS {name}"
    for column in count_columns:
        if column in int_columns:
            yield f"{column} >> 6 AS {_value_column_name(column)}"
            yield f"1L << int({column} & 63) AS {_bitmap_column_name(column)}"
        else:
            yield f"{column} AS {_value_column_name(column)}"


def _distinct_count_sql(count: DistinctCount, int_columns: Collection[str]) -> str:
    """Return SQL for the number of distinct values in a partial aggregate."""
    count_sql = (
        f"bit_count(bit_or({_bitmap_column_name(count.column)}))"
        if count.column in int_columns
        else "1"
    )
    return f"if({_value_column_name(count.column)} IS NULL, {int(count.count_null)}, {count_sql})"


def _grouping_id(grouping_set: Keys, columns: Sequence[str]) -> int:
    """Compute the value of SQL's `grouping_id()` for a grouping set."""
    return sum(
        1 << bit
        for bit, column in enumerate(reversed(columns))
        if column not in grouping_set
    )


def _value_column_name(column: str) -> str:
    return f"_value_{column}"


def _bitmap_column_name(column: str) -> str:
    return f"_bits_{column}"


def _to_sql_list(numbers: Iterable[int]) -> str:
    return ", ".join(map(str, numbers))
