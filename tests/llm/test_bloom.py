from random import Random

from tests.comparing import get_physical_plan, collect_sorted
from tests.llm.corpus import make_documents, prose
from tillhouse.llm.bloom import (
    MAX_FILTER_BYTES_KEY,
    build_bloom_filter,
    bloom_prefilter,
)
from tillhouse.llm.line_dedup import drop_duplicate_lines
from tillhouse.llm.near_dedup import drop_near_duplicates


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    filtered_df = bloom_prefilter(df, df.filter("id % 10 = 0"), "id")
    assert (
        filtered_df.filter("id % 10 = 0").count() == 5000 and filtered_df.count() < 5200
    )
    assert "SortMergeJoin" not in get_physical_plan(filtered_df)
    assert bloom_prefilter(df, df.filter("id < 0"), "id").count() == 0


def test_saturated_filter_does_not_change_dedup_results(spark, configure):
    configure(MAX_FILTER_BYTES_KEY, "64")
    assert build_bloom_filter(spark.range(10_000), "id").n_blocks == 1

    rng = Random(8)
    originals = [(n, " ".join(prose(rng, 60))) for n in range(400)]
    docs = make_documents(
        spark, originals + [(1000 + n, f"{text} too") for n, text in originals[:300]]
    )
    assert collect_sorted(drop_duplicate_lines(docs)) == originals
    assert collect_sorted(drop_near_duplicates(docs)) == originals
