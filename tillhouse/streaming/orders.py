"""Streaming order totals from nightly exports, where a later export fully replaces an order."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillhouse.functions.money import SALES, amount_from_parts
from tillhouse.sources.layers import Layer
from tillhouse.streaming.sinks import KeyedTable, start_stream

ORDER_TOTALS = KeyedTable("order_totals", ["ord_id"])

_METRIC_COLUMNS = ["line_count", "units", "low", "high"]
_METRICS_DDL = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)


def track_order_totals(
    delta_lines: DataFrame, silver: Layer, every: str | None = None
) -> StreamingQuery:
    """Maintain each order's line count, units and value from its latest export.

    Each order has one state row, holding its export timestamps and the latest export's sums. This
    lets an export span micro-batches, excludes late rows from older exports from the totals, and
    lets each batch emit its updated orders without reading a stored table.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate each Arrow batch before the shuffle to reduce large orders to a few rows."""
        for batch in batches:
            grouped = pa.table(batch).group_by(["ord_id", "export"], use_threads=False)
            sums = grouped.aggregate([(name, "sum") for name in _METRIC_COLUMNS])
            yield from sums.rename_columns(batch.schema.names).to_batches()

    def update_order_state(
        key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        exports, sums = state.get if state.exists else ([], [])
        seen_exports = set(exports)
        latest_export = max(exports, default="")
        for batch in batches:
            for export, *metrics in zip(
                *(batch[c].tolist() for c in ["export", *_METRIC_COLUMNS])
            ):
                seen_exports.add(export)
                if export > latest_export:
                    latest_export, sums = export, metrics
                elif export == latest_export:
                    sums = [acc + value for acc, value in zip(sums, metrics)]
        state.update((sorted(seen_exports), sums))
        columns = ["ord_id", "export", "exports_seen", *_METRIC_COLUMNS]
        yield pd.DataFrame(
            [(*key, latest_export, len(seen_exports), *sums)], columns=columns
        )

    metric_exprs = dict(zip(_METRIC_COLUMNS, ("1", "qty", *SALES.parts())))
    # String timestamps preserve sort order and avoid time zone conversion in Python.
    lines = delta_lines.dropna(subset=["ord_id", "exported_at"]).selectExpr(
        "ord_id",
        "string(exported_at) AS export",
        *(f"coalesce({sql}, 0L) AS {name}" for name, sql in metric_exprs.items()),
    )
    partial_sums_df = lines.mapInArrow(
        pre_aggregate, f"ord_id long, export string, {_METRICS_DDL}"
    )
    updated_df = partial_sums_df.groupBy("ord_id").applyInPandasWithState(
        update_order_state,
        f"ord_id long, export string, exports_seen long, {_METRICS_DDL}",
        "exports array<string>, sums array<long>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    totals_df = updated_df.selectExpr(
        "ord_id",
        "CAST(export AS TIMESTAMP_NTZ) AS exported_at",
        "exports_seen",
        "line_count",
        "units",
        f"{amount_from_parts('low', 'high')} AS order_value",
    )
    return start_stream(
        totals_df, silver, ORDER_TOTALS.name, ORDER_TOTALS.upsert, "update", every
    )
