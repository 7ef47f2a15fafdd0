from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tests.building import make_df
from tests.comparing import collect_sorted
from tillhouse.sources import layers
from tillhouse.sources.layers import UNPARTITIONED, Layer
from tillhouse.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_folder,
    workspace,
)


def year():
    return coalesce(F.year("day"), lit(0))


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "layer"))


def test_tables_are_published_atomically(spark, layer):
    with layer.draft() as draft:
        assert draft.replace("one", spark.range(1)) == 1
        assert draft.replace("two", spark.range(2)) == 2
        assert layer.current().tables == []
        draft.publish()
    assert layer.current().tables == ["one", "two"]


def test_aborted_draft_removes_only_its_own_files(spark, layer, tmp_path):
    layer.replace("ids", spark.range(2))
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(RuntimeError), layer.draft() as draft:
        draft.replace("ids", spark.range(5))
        raise RuntimeError
    assert layer.read("ids").count() == 2
    assert set(tmp_path.rglob("*")) == files_before


def test_reader_keeps_its_snapshot_when_table_is_overwritten_from_itself(spark, layer):
    old_df = layer.replace("ids", spark.range(3))
    new_df = layer.replace("ids", old_df.filter("id > 0"))
    assert (old_df.count(), new_df.count()) == (3, 2)


def test_publish_fails_after_concurrent_write(spark, layer):
    with layer.draft() as stale_draft:
        stale_draft.replace("ids", spark.range(5))
        layer.replace("ids", spark.range(1))
        with pytest.raises(FileExistsError):
            stale_draft.publish()
    assert layer.read("ids").count() == 1


def test_empty_table_preserves_and_enforces_schema(spark, layer):
    assert layer.replace("ids", spark.range(0)).dtypes == [("id", "bigint")]
    with pytest.raises(ValueError, match="cannot take rows"):
        layer.append("ids", spark.range(1).toDF("other"))
    with pytest.raises(LookupError):
        layer.read("names")


def test_partition_overwrite_preserves_files_of_other_partitions(spark, layer):
    old_date = date(2021, 5, 5)
    new_date = date(2023, 1, 1)
    with layer.draft() as draft:
        days_df = make_df(
            spark, "day date", [(old_date,), (date(2022, 1, 1),), (None,)]
        )
        draft.replace("days", days_df, year())
        unchanged_paths = draft.paths("days", [2021, 0])
        draft.replace_parts(
            "days", make_df(spark, "day date", [(new_date,)]), year(), [2022, 2023]
        )
        draft.publish()
    assert collect_sorted(layer.read("days")) == [(None,), (old_date,), (new_date,)]
    assert layer.current().paths("days", [2021, 0]) == unchanged_paths


def test_rows_appended_without_partition_key_are_unpartitioned(spark, layer):
    old_date = date(2021, 5, 5)
    new_date = date(2023, 1, 1)
    with layer.draft() as draft:
        draft.replace(
            "days",
            make_df(spark, "day date", [(old_date,), (new_date,), (None,)]),
            year(),
        )
        draft.append("days", make_df(spark, "day date", [(new_date,)]))
        assert draft.parts("days") == [0, 2021, 2023]
        assert collect_sorted(draft.read("days", [2023, UNPARTITIONED])) == [
            (new_date,),
            (new_date,),
        ]


def test_small_appends_are_compacted(spark, layer, monkeypatch):
    monkeypatch.setattr(layers, "MAX_APPENDED_FOLDERS", 3)
    for i in range(6):
        layer.append("ids", spark.range(i, i + 1, numPartitions=1))
    assert collect_sorted(layer.read("ids")) == [(i,) for i in range(6)]
    assert len(layer.current().paths("ids")) <= 3


def test_superseded_paths_are_unreferenced_by_retained_releases(spark, layer):
    layer.replace("kept", spark.range(1))
    layer.replace("ids", spark.range(1))
    original_paths = layer.current().paths("ids")
    layer.replace("ids", spark.range(2))
    assert layer.superseded_paths(keep_releases=2) == []
    assert layer.superseded_paths(keep_releases=1) == original_paths


def test_orphan_files_from_killed_writer_are_superseded_after_next_publish(
    spark, layer
):
    orphaned_draft = layer.draft()
    orphaned_draft.replace(
        "days", make_df(spark, "day date", [(date(2021, 5, 5),)]), year()
    )
    assert layer.superseded_paths() == []
    layer.replace("ids", spark.range(1))
    assert layer.superseded_paths() == orphaned_draft.paths("days")


def test_layer_deletes_only_its_own_unreferenced_files(spark, layer):
    Layer(spark, layer.folder.path).replace("ids", spark.range(1))
    other_writer_paths = layer.current().paths("ids")
    with layer.draft() as draft:
        draft.replace("ids", spark.range(2), col("id"))
        retained_paths = draft.paths("ids", [0])
        draft.replace_parts("ids", spark.range(1, 3), col("id"), [1])
        draft.publish()
    assert layer.free_superseded()["ids"] > 0 and layer.free_superseded().total() == 0
    assert layer.superseded_paths(keep_releases=1) == other_writer_paths
    assert (
        layer.current().paths("ids", [0]) == retained_paths
        and layer.read("ids").count() == 3
    )


def test_workspace_removes_tables_and_restores_settings(spark):
    original_settings = spark.conf.getAll
    with workspace(spark, "test") as store:
        (file,) = store(spark.range(3, numPartitions=1)).inputFiles()
    assert not Path(file.removeprefix("file:")).exists()
    assert original_settings.items() <= spark.conf.getAll.items()


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    with create_scratch_folder(spark, "test") as folder:
        assert materialize(spark.range(3), folder).count() == 3
        assert Path(folder.path).is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert not Path(folder.path).exists()


def test_filter_on_scratch_table_prunes_partitions(spark):
    with create_scratch_folder(spark, "test") as folder:
        df = spark.range(4).selectExpr("id", "string(id % 2) AS side")
        materialized_df = materialize(df, folder, partition_by="side")
        # Corrupt the other partition's files so that the read fails unless they are pruned.
        pruned_files = list(Path(folder.path).glob("*/side=0/*.parquet"))
        for file in pruned_files:
            file.write_bytes(bytes(file.stat().st_size))
        assert pruned_files and collect_sorted(
            materialized_df.filter("side = '1'")
        ) == [(1, "1"), (3, "1")]
