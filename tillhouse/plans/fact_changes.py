"""Track changed fact months and net row counts from merges since the last full silver load.

This metadata is published with the facts, so an aggregate that records its source release can
catch up after any number of merges and full loads, or after a crash.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.sources.layers import Draft, Release

_FULL_LOAD_RELEASE_KEY = "facts_loaded_in"
_MONTH_MERGE_RELEASES_KEY = "fact_months_merged_in"
_NET_ROWS_ADDED_KEY = "rows_gained_by_merges"


def month_key(date_column: str) -> Column:
    """Return the month as a yyyyMM integer (202103 for March 2021), or 0 for a null date."""
    return expr(f"coalesce(year({date_column}) * 100 + month({date_column}), 0)")


def record_full_load(draft: Draft) -> None:
    """Record that a draft replaces all facts, and reset the merge history."""
    draft.notes |= {
        _FULL_LOAD_RELEASE_KEY: draft.number,
        _MONTH_MERGE_RELEASES_KEY: {},
        _NET_ROWS_ADDED_KEY: {},
    }


def record_merge(draft: Draft, months: Iterable[int]) -> None:
    """Record that a draft changes the facts for the given months."""
    draft.notes[_MONTH_MERGE_RELEASES_KEY] |= {
        str(month): draft.number for month in months
    }


def record_net_rows_added(draft: Draft, table: str, net_rows_added: int) -> None:
    """Add a merge's net row count (inserted minus deleted) to the table's running total."""
    totals = draft.notes.setdefault(_NET_ROWS_ADDED_KEY, {})
    totals[table] = totals.get(table, 0) + net_rows_added


def get_net_rows_added(silver: Release) -> dict[str, int]:
    """Return the net rows added to each table by merges since the last full load."""
    return silver.notes.get(_NET_ROWS_ADDED_KEY, {})


def get_changed_months(silver: Release, since_release: int) -> list[int] | None:
    """Return the months merged after `since_release`, or None if a full load has run since."""
    if silver.notes[_FULL_LOAD_RELEASE_KEY] > since_release:
        return None
    merges = silver.notes[_MONTH_MERGE_RELEASES_KEY].items()
    return sorted(int(month) for month, release in merges if release > since_release)
