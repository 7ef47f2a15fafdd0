"""Exactly-once sinks that write micro-batches to a layer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.latest import get_top_record_per_key
from tillhouse.sources.layers import MAX_APPENDED_FOLDERS, Draft, Layer, Release


def start_stream(
    rows: DataFrame,
    layer: Layer,
    name: str,
    write_batch: Callable[[Draft, DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that publishes one release of `layer` per micro-batch, using `write_batch`.

    The stream processes the available data and stops, unless `every` sets a trigger interval such
    as "1 minute". Restarting with the same name resumes from its checkpoint in the layer.
    Each release records its batch ID, which makes replays after a crash idempotent.
    """
    batch_id_key = f"last_batch_of_{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with layer.draft() as draft:
            last_batch_id = draft.notes.get(batch_id_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(f"the checkpoint of {name} is older than its tables")
            if batch_id == last_batch_id:
                # A replayed batch must still be evaluated so that Spark commits the stream's state.
                batch_df.write.format("noop").mode("append").save()
                return
            write_batch(draft, batch_df)
            draft.notes[batch_id_key] = batch_id
            draft.publish()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{layer.folder.path}/_checkpoints/{name}")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table for streaming upserts, with one row per key.

    Upserts are append-only, so their cost scales with the batch rather than the table. Reads
    return the latest row per key, and that result is periodically compacted into one folder.
    """

    name: str
    keys: Sequence[str]

    def upsert(self, draft: Draft, rows: DataFrame) -> None:
        """Upsert `rows`, which must contain at most one row per key."""
        draft.append(self.name, rows.withColumn("_release", lit(draft.number)))
        # Compact before the layer's own compaction triggers, as that would reorder the folders.
        if len(draft.paths(self.name)) >= MAX_APPENDED_FOLDERS:
            draft.replace(self.name, self._current(draft))

    def read(self, release: Release) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(release).drop("_release")

    def _current(self, release: Release) -> DataFrame:
        paths = release.paths(self.name)
        base_df = release.read_paths(self.name, paths[:1])
        if len(paths) <= 1:
            return base_df
        value_cols = [
            column
            for column in base_df.columns
            if column not in (*self.keys, "_release")
        ]
        upserts_df = release.read_paths(self.name, paths[1:])
        latest_df = get_top_record_per_key(
            upserts_df, self.keys, [["_release", *value_cols]]
        )
        unchanged_df = base_df.join(latest_df, list(self.keys), "left_anti")
        return unchanged_df.unionByName(latest_df).select(*base_df.columns)
