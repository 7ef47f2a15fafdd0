"""Pipeline tests on a synthetic corpus seeded with a test case for each stage."""

from collections import Counter
from random import Random

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.building import make_df
from tests.llm.corpus import prose, with_conflicting_columns
from tillhouse.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLEAN_DOC_IDS = range(40)
SHOUTING, SHORT, NULL, COPY, QUOTING, REFLOWED = range(100, 106)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Collect each stage's output rows. Every read of the corpus fails on its first attempt."""
    rng = Random(15)
    data_dir = tmp_path_factory.mktemp("corpus")

    def make_line():
        return " ".join(prose(rng, 150, 40))

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    texts = {
        doc_id: f"{make_line()}\n{make_line()}" for doc_id in (*CLEAN_DOC_IDS, None)
    }
    texts |= {
        SHOUTING: "!! ".join(prose(rng, 5000, 40)).upper(),
        SHORT: "too short",
        NULL: None,
        COPY: texts[0],
        QUOTING: f"{make_line()}\n{texts[1].splitlines()[0]} indeed",
        REFLOWED: texts[2].replace("\n", " "),
    }
    sources = {0: "a", 1: "a", 2: None}
    rows = [(n, text, None, sources.get(n, "b"), None) for n, text in texts.items()]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[3]]).coalesce(1)
    docs = with_conflicting_columns(docs.mapInArrow(fail_on_first_attempt, docs.schema))
    make_df(spark, LABELS_SCHEMA, [(n, 1, 0) for n in CLEAN_DOC_IDS]).write.parquet(
        f"{data_dir}/labels.parquet"
    )

    results = {"columns": docs.columns}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(data_dir)))
        results[name] = docs.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_filter_drops_only_expected_documents(outputs):
    retained_ids = [*CLEAN_DOC_IDS, None, QUOTING]
    assert ids(outputs["quality_rules"]) == Counter([*retained_ids, 3, REFLOWED, COPY])
    assert ids(outputs["line_dedup"]) == Counter([*retained_ids, 3, REFLOWED])
    assert ids(outputs["near_dedup"]) == Counter(retained_ids)
    (quoting_doc,) = (doc for doc in outputs["near_dedup"] if doc.doc_id == QUOTING)
    assert "\n" not in quoting_doc.text and quoting_doc.n_chars == len(quoting_doc.text)


def test_stages_before_packing_preserve_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(outputs[name][0].asDict()) == outputs["columns"]


def test_every_sampled_copy_is_packed(outputs):
    copy_counts = ids(outputs["source_mixing"])
    assert copy_counts[0] == copy_counts[1] == copy_counts[2] == 3 and len(
        copy_counts
    ) < len(outputs["near_dedup"])
    assert ids(piece for piece in outputs["packing"] if piece.piece == 0) == copy_counts


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
