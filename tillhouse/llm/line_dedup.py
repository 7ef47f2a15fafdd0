"""Remove lines that are exact or near duplicates (edit distance 1) of an earlier corpus line.

Near duplicates are found by a deletion-neighbourhood join (Bocek et al., "Fast Similarity Search in
Large Dictionaries", 2007). A variant is a line with one marked gap, at which zero or one tokens
have been deleted. Two lines are within one edit if and only if they share a variant, so each line
is compared only with the first occurrence of each of its variants, however common the variant is.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_size,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    shiftright,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.bloom import bloom_prefilter
from tillhouse.llm.documents import DOC_KEY, pack_with_doc_key, unpack_rows
from tillhouse.operators.lookup import salted_join
from tillhouse.sources.scratch import Materializer, materialize, workspace

# Columns that identify a line. Sorting by them gives corpus order.
LINE_KEY = [*DOC_KEY, "line_no"]

Unit = Literal["word", "character"]


def dedup_lines(docs: DataFrame, unit: Unit = "word", min_units: int = 8) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines` from `text`, and add n_lines and n_removed.

    Every row is returned. The remaining lines are unchanged, and a null text stays null. Rows
    that are equal in every column are treated as one document and get the same result.
    """
    deduped = _remove_lines(docs, find_duplicate_lines(docs, unit, min_units))
    return unpack_rows(deduped, text="text", n_lines="n_lines", n_removed="n_removed")


def drop_duplicate_lines(
    docs: DataFrame, unit: Unit = "word", min_units: int = 8
) -> DataFrame:
    """Like `dedup_lines`, but return only the input columns and drop documents it makes blank."""
    deduped = _remove_lines(docs, find_duplicate_lines(docs, unit, min_units))
    return unpack_rows(
        deduped.filter(r"n_removed = 0 OR text RLIKE '\\S'"), text="text"
    )


def find_duplicate_lines(
    docs: DataFrame, unit: Unit = "word", min_units: int = 8
) -> DataFrame:
    """Return the `LINE_KEY` of each line within one edit of an earlier line, even a removed one.

    An edit inserts, deletes or replaces one token, as defined by `unit`. Neighbourhoods grow as
    line length to the power of the edit distance, so use a coarser unit for looser matching. Lines
    with fewer than `min_units` tokens match only exact duplicates. Matching normalises whitespace,
    is case-sensitive and skips blank lines. Lines are ordered by doc_id (nulls last), row hash and
    line number. Exact duplicates are detected by a 128-bit fingerprint.
    """
    with workspace(docs.sparkSession, "lines") as store:
        lines = store(_fingerprint_lines(docs, unit, min_units))
        first_line = F.min(struct(*LINE_KEY, "halves")).alias("first")
        line_counts = lines.groupBy("line_id", "line_check").agg(
            first_line, F.count("*").alias("copies")
        )
        unique_lines = store(
            line_counts.select("line_id", "line_check", "copies", "first.*")
        )

        candidates = store(
            _tokenise_lines(
                docs, store(_find_candidate_lines(unique_lines, store)), unit
            )
        )
        near_duplicates = _find_near_duplicates(candidates, store)
        return materialize(
            _find_exact_duplicates(lines, unique_lines).unionByName(near_duplicates)
        )


def within_one_edit(left: Column, right: Column) -> Column:
    """Check that two arrays are within edit distance 1, using their common prefix and suffix."""

    def common_prefix_length(xs: Column, ys: Column) -> Column:
        matches = zip_with(xs, ys, lambda x, y: x.eqNullSafe(y))
        return array_position(array_append(matches, False), False) - 1

    matched_length = common_prefix_length(left, right) + common_prefix_length(
        reverse(left), reverse(right)
    )
    max_length = greatest(F.size(left), F.size(right))
    return (F.abs(F.size(left) - F.size(right)) <= 1) & (
        matched_length >= max_length - 1
    )


def _remove_lines(docs: DataFrame, line_keys: DataFrame) -> DataFrame:
    removals = line_keys.groupBy(*DOC_KEY).agg(collect_list("line_no").alias("gone"))
    # Use a shuffle hash join built on the line numbers to avoid sorting the much larger texts.
    doc_lines = pack_with_doc_key(docs).join(
        removals.hint("shuffle_hash"), DOC_KEY, "left"
    )
    doc_lines = doc_lines.withColumns(
        {"lines": split("row.text", "\n"), "gone": coalesce("gone", array())}
    )
    retained_line_nos = array_except(transform("lines", lambda _, i: i), "gone")
    retained_text = array_join(
        transform(retained_line_nos, lambda i: col("lines")[i]), "\n"
    )
    text = when(F.size("gone") > 0, retained_text).otherwise(col("row.text"))
    return doc_lines.select(
        "row",
        # Without the explode, a downstream filter would split the text again for every line.
        explode(array(text)).alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_removed"),
    )


def _delimit_units(line: Column, unit: Unit) -> Column:
    """Return the line as space-delimited tokens. In character mode, spaces are encoded as tabs."""
    needs_normalising = line.rlike(r"[\t-\r]") | line.contains("  ")
    normalised = trim(
        when(needs_normalising, regexp_replace(line, r"\s+", " ")).otherwise(line)
    )
    if unit == "word":
        return normalised
    return rtrim(regexp_replace(translate(normalised, " ", "\t"), "(?s).", "$0 "))


def _fingerprint_lines(docs: DataFrame, unit: Unit, min_units: int) -> DataFrame:
    """Return the key, fingerprint and half-line hashes (`halves`) of each non-blank line.

    A variant deletes at most one token, and its gap leaves one half of the rest intact. Lines
    that share a variant therefore also share one of these four hashes.
    """
    exploded_lines = posexplode(split("row.text", "\n")).alias("line_no", "line")
    lines = (
        pack_with_doc_key(docs)
        .select(*DOC_KEY, exploded_lines)
        .filter(col("line").rlike(r"\S"))
    )
    units, size = col("units"), col("size")
    lines = lines.withColumn("units", _delimit_units(col("line"), unit))
    n_spaces = octet_length(units) - octet_length(replace(units, lit(" ")))
    half_hashes = [
        xxhash64(
            length, lit(side), call_function("substring_index", units, lit(" "), count)
        )
        for length in (size, size - 1)
        for side, count in (
            ("head", shiftright(length, 1)),
            ("tail", -shiftright(length, 1)),
        )
    ]
    return lines.withColumn("size", n_spaces + 1).select(
        *LINE_KEY,
        xxhash64(units).alias("line_id"),
        xxhash64(size, units).alias("line_check"),
        when(size >= min_units, array(*half_hashes)).alias("halves"),
    )


def _find_exact_duplicates(lines: DataFrame, unique_lines: DataFrame) -> DataFrame:
    duplicated = unique_lines.filter("copies > 1").select(
        "line_id",
        col("line_check").alias("first_check"),
        struct(*LINE_KEY).alias("first"),
    )
    matches = salted_join(
        lines.drop("halves"), duplicated, "line_id", LINE_KEY, "inner"
    )
    is_duplicate = (col("line_check") == col("first_check")) & (
        struct(*LINE_KEY) > col("first")
    )
    return matches.filter(is_duplicate).select(*LINE_KEY).distinct()


def _find_candidate_lines(unique_lines: DataFrame, store: Materializer) -> DataFrame:
    """Return each document's `line_nos` that share a half-line hash; only these need variants."""
    half_hashes = unique_lines.select(*LINE_KEY, explode("halves").alias("half"))
    shared_hashes = store(
        half_hashes.groupBy("half").count().filter("count > 1").select("half")
    )
    prefiltered = bloom_prefilter(half_hashes, shared_hashes, "half")
    candidates = salted_join(prefiltered, shared_hashes, "half", LINE_KEY, "left_semi")
    return candidates.groupBy(*DOC_KEY).agg(collect_set("line_no").alias("line_nos"))


def _tokenise_lines(docs: DataFrame, candidates: DataFrame, unit: Unit) -> DataFrame:
    candidate_docs = bloom_prefilter(
        pack_with_doc_key(docs), candidates, "row_hash"
    ).join(candidates, DOC_KEY)
    doc_lines = candidate_docs.withColumn("lines", split("row.text", "\n"))
    candidate_lines = transform(
        "line_nos", lambda i: struct(i.alias("line_no"), col("lines")[i].alias("line"))
    )
    lines = doc_lines.select(*DOC_KEY, inline(candidate_lines)).distinct()
    return lines.select(
        *LINE_KEY, split(_delimit_units(col("line"), unit), " ").alias("units")
    )


def _hash_deletion_variants(lines: DataFrame) -> DataFrame:
    """Hash all deletion variants of each line, in time linear in the line's length.

    A variant's hash is the XOR of its token hashes. Tokens before the gap are hashed with their
    offset from the start, and tokens after it with their offset from the end.
    """
    padded_units = array_append("units", "")
    padded_lines = lines.repartition(*LINE_KEY).select(
        *LINE_KEY, F.size(padded_units).alias("size"), padded_units.alias("units")
    )
    pos = col("at")
    token_hashes = padded_lines.select(
        *LINE_KEY, "size", posexplode("units").alias("at", "unit")
    ).select(
        *LINE_KEY,
        pos,
        (pos == col("size") - 1).alias("is_end"),
        xxhash64("unit", pos).alias("ahead"),
        xxhash64("unit", pos - col("size")).alias("behind"),
    )
    line_window = Window.partitionBy(*LINE_KEY).orderBy("at")
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor("ahead").over(running_window).bitwiseXOR(col("ahead"))
    suffix_hash = (
        bit_xor("behind")
        .over(full_window)
        .bitwiseXOR(bit_xor("behind").over(running_window))
    )
    deletion_hashes = token_hashes.withColumn(
        "deleted", prefix_hash.bitwiseXOR(suffix_hash)
    )
    gap_only_hash = col("deleted").bitwiseXOR(col("behind"))
    variants = when(col("is_end"), array(gap_only_hash)).otherwise(
        array(gap_only_hash, "deleted")
    )
    return deletion_hashes.select(*LINE_KEY, explode(variants).alias("variant"))


def _find_near_duplicates(lines: DataFrame, store: Materializer) -> DataFrame:
    """Join each variant to its first occurrence, then verify the edit distance on the tokens."""
    line_key = struct(*LINE_KEY)
    variants = store(_hash_deletion_variants(lines))
    variant_stats = variants.groupBy("variant").agg(
        F.min(line_key).alias("first"), F.count("*").alias("n")
    )
    matches = salted_join(
        variants, variant_stats.filter("n > 1"), "variant", LINE_KEY, "inner"
    )
    later_matches = matches.filter(line_key > col("first"))
    pairs = store(
        later_matches.select(*LINE_KEY, xxhash64("first").alias("partner")).distinct()
    )

    line_lookup = lines.select(
        xxhash64(line_key).alias("partner"),
        line_key.alias("first"),
        col("units").alias("other"),
    )
    line_pairs = salted_join(pairs, line_lookup, "partner", LINE_KEY, "inner").join(
        lines, LINE_KEY
    )
    is_duplicate = (line_key > col("first")) & within_one_edit(
        col("units"), col("other")
    )
    return line_pairs.filter(is_duplicate).select(*LINE_KEY).distinct()
