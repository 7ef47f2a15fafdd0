"""Mix sources to target weights using pivotal dependent rounding.

A source's target determines the expected number of copies of each of its documents, e.g. 2.4. The
integer part is always included. The fractional parts are rounded pairwise (Deville and Tillé,
Biometrika 1998): mass, in words, is transferred at random between two documents, preserving both
expectations, until one is fully included or excluded. Each node of a reduction tree passes its
undecided item to its parent. Every step preserves the source's total, so only the last undecided
item introduces rounding error.

Randomness comes from document hashes, so results are deterministic across reruns, task retries and
partitionings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.bloom import bloom_prefilter
from tillhouse.llm.documents import DOC_KEY, pack_with_doc_key, split_words
from tillhouse.operators.lookup import salted_join
from tillhouse.operators.ordered import magnitude_bucket, with_running_totals
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.scratch import Materializer, materialize, workspace

# Each node of the reduction tree has 2 ** FAN_IN_BITS children.
FAN_IN_BITS = 6

# Maximum number of copies of one row that a task generates per batch.
COPIES_AT_ONCE = 1 << 16

# A document being rounded: `mass` of its `size` words are in the mix, and `lot` is its seeded hash.
_ITEM_TYPE = "struct<size: long, lot: long, order: long, row_hash: long, mass: double>"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin in code point order, nulls last."""
    sort_key = struct(isnull("source").alias("is_null"), "source").alias("name")
    sources = (
        docs.select("source").distinct().select(sort_key).repartitionByRange("name")
    )
    partitioned = materialize(sources.withColumn("stretch", spark_partition_id()))
    ranked = with_running_totals(
        partitioned, [], "name", col("stretch"), {"rank": lit(1)}
    )
    weight = lit([float(weight) for weight in cycle])[(col("rank") - 1) % len(cycle)]
    return ranked.select("name.source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (doc_id, source, text) row to include in the mix.

    Returns doc_id, size, source_size, target, taken, source and copies for each input row.

    Sizes are in words. A total of `budget` times the corpus size is allocated by `weights` (source,
    weight). Each source is capped at `max_epochs` times its size, and the excess is redistributed.
    Documents are sampled whole, 0 to `max_epochs` times, and the words `taken` from a source differ
    from its target by at most half of one document.

    Null is treated as a regular source. Sources without a positive weight and texts that are null
    or have no words contribute nothing. Duplicate rows each count, and ids need not be unique.
    """
    plan = _compute_copy_counts(
        docs.select("doc_id", "source", "text"), weights, budget, max_epochs, seed
    )
    copies = expr("(copies + repeat) div repeats")
    return _replicate_rows(plan, "repeats").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample rows as described in `plan_mix`, returning each one unchanged, once per copy."""
    sampled = _compute_copy_counts(docs, weights, budget, max_epochs, seed).filter(
        "copies > 0"
    )
    deduped = bloom_prefilter(
        pack_with_doc_key(docs), sampled, "row_hash"
    ).dropDuplicates(DOC_KEY)
    return _replicate_rows(
        deduped.join(sampled.select(*DOC_KEY, "copies"), DOC_KEY), "copies"
    ).select("row.*")


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add `target` to (source_size, weight): the weight times a common scale, up to the cap.

    Sources reach their caps in order of cap / weight. Assuming that any prefix of that order is
    capped gives a lower bound on the scale, exact for the true prefix, so the maximum is used.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    total_budget = budget * (sources.agg(F.sum("source_size")).head()[0] or 0)
    breakpoints = sources.filter(weight > 0).groupBy((cap / weight).alias("full_at"))
    breakpoints = breakpoints.agg(
        F.sum(cap).alias("cap"), F.sum(weight).alias("weight")
    )
    sum_columns = {"caps": col("cap"), "weights": weight}
    cumulative = with_running_totals(
        breakpoints, [], "full_at", magnitude_bucket("full_at"), sum_columns
    )
    remaining_budget = total_budget - (col("caps") - col("cap"))
    remaining_weight = col("weights_overall") - col("weights") + weight
    scale = cumulative.agg(F.max(remaining_budget / remaining_weight)).head()[0] or 0.0
    return sources.withColumn("target", least(cap.cast("double"), weight * scale))


def pivotal_rounding(items: DataFrame, store: Materializer) -> DataFrame:
    """Return the `DOC_KEY` of the items rounded up, given rows of (source_id, tree_bits, item).

    A source's tree has 2 ** `tree_bits` leaves, at least one per item, and items are assigned to
    leaves by hash. Each node thus collects about 2 ** `FAN_IN_BITS` items, whatever the source size.
    """
    rounded_up = []
    max_tree_bits = items.agg(F.max("tree_bits")).head()[0] or 0
    for reduced_bits in range(
        FAN_IN_BITS, max(max_tree_bits, 1) + FAN_IN_BITS, FAN_IN_BITS
    ):
        n_nodes = expr(f"shiftleft(1L, greatest(tree_bits - {reduced_bits}, 0))")
        node = pmod("item.lot", n_nodes).alias("node")
        # Sort largest first, which tends to leave a small document for the final rounding.
        sorted_items = sort_array(collect_list("item"), asc=False)
        grouped = items.groupBy("source_id", "tree_bits", node).agg(
            sorted_items.alias("entrants")
        )
        outcome = _pivotal_reduce(col("entrants"), reduced_bits).alias("outcome")
        level_results = store(grouped.select("source_id", "tree_bits", outcome))
        rounded_up.append(level_results.select(inline("outcome.winners")))
        items = level_results.select(
            "source_id", "tree_bits", col("outcome.open").alias("item")
        )
    rounded_up.append(items.select("item.*").filter("2 * mass >= size"))
    return union_by_name(rounded_up).select(*DOC_KEY)


def _pivotal_reduce(items: Column, level: int) -> Column:
    """Round items pairwise, returning the undecided one (`open`) and those rounded up (`winners`)."""

    def round_pair(state: Column, item: Column) -> Column:
        pivot = state.open
        total_mass = pivot.mass + item.mass
        max_mass = least(pivot.size, total_mass)
        min_mass = greatest(total_mass - item.size, lit(0.0))
        uniform_draw = xxhash64(pivot.lot, item.lot, lit(level)) / 2.0**64 + 0.5

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            remainder = donor.withField("mass", total_mass - receiver.size)
            receiver_included = _rounding_state(
                remainder, array_append(state.winners, receiver)
            )
            donor_excluded = _rounding_state(
                receiver.withField("mass", total_mass), state.winners
            )
            return when(total_mass >= receiver.size, receiver_included).otherwise(
                donor_excluded
            )

        pivot_receives = uniform_draw * (max_mass - min_mass) < pivot.mass - min_mass
        return when(pivot_receives, transfer_mass(pivot, item)).otherwise(
            transfer_mass(item, pivot)
        )

    initial_state = _rounding_state(items[0], array().cast(f"array<{_ITEM_TYPE}>"))
    return aggregate(F.slice(items, 2, size(items)), initial_state, round_pair)


def _rounding_state(undecided: Column, rounded_up: Column) -> Column:
    return struct(undecided.alias("open"), rounded_up.alias("winners"))


def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return each distinct row with its input count (`repeats`) and total output count (`copies`)."""
    word_counts = pack_with_doc_key(docs).select(
        *DOC_KEY,
        "row.doc_id",
        "row.source",
        size(split_words("row.text")).cast("long").alias("size"),
    )
    with workspace(docs.sparkSession, "mix") as store:
        deduped = word_counts.groupBy(*word_counts.columns).agg(
            count("*").alias("repeats")
        )
        doc_sizes = store(deduped.withColumn("source_id", _source_id()))
        targets = compute_source_targets(
            store(_join_source_weights(doc_sizes, weights)), budget, max_epochs
        )

        epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
        expected_copies = when(col("size") > 0, col("repeats") * epochs).otherwise(0.0)
        allocations = salted_join(doc_sizes, targets, "source_id", DOC_KEY, "inner")
        allocations = store(allocations.withColumn("expected", expected_copies))

        mass = col("expected") % 1 * col("size")
        item = struct("size", xxhash64(lit(seed), *DOC_KEY), *DOC_KEY, mass).cast(
            _ITEM_TYPE
        )
        items = allocations.filter(mass > 0).select(
            "source_id", "tree_bits", item.alias("item")
        )
        rounded_up = pivotal_rounding(items, store).withColumn("extra", lit(1))
        copies = floor("expected") + coalesce("extra", lit(0))
        return materialize(
            allocations.join(rounded_up, DOC_KEY, "left").withColumn("copies", copies)
        )


def _replicate_rows(rows: DataFrame, times: str) -> DataFrame:
    """Replicate each row by its `times` column, numbering the copies from 0 in `repeat`.

    Rows with many copies are split into batches and repartitioned to avoid skew.
    """
    last_index = col(times) - 1
    batch_start = col("first")
    batch_starts = sequence(lit(0), last_index, lit(COPIES_AT_ONCE))
    single_batch = rows.filter(last_index < COPIES_AT_ONCE).withColumn("first", lit(0))
    multi_batch = rows.filter(last_index >= COPIES_AT_ONCE).withColumn(
        "first", explode(batch_starts)
    )
    repartitioned = multi_batch.repartition(
        get_shuffle_partitions(rows.sparkSession), "row_hash", "first"
    )
    copy_indices = sequence(
        batch_start, least(batch_start + COPIES_AT_ONCE - 1, last_index)
    )
    return single_batch.unionByName(repartitioned).withColumn(
        "repeat", explode(copy_indices)
    )


def _source_id() -> Column:
    """Encode the source as a null-safe join key."""
    return to_json(array("source"))


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    sources = doc_sizes.groupBy("source_id").agg(
        F.sum(col("size") * col("repeats")).alias("source_size"),
        ceil(log2(count("*"))).cast("int").alias("tree_bits"),
    )
    source_weights = weights.groupBy(_source_id().alias("source_id")).agg(
        F.max("weight").alias("weight")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    return sources.join(source_weights, "source_id", "left").withColumn(
        "weight", weight
    )
