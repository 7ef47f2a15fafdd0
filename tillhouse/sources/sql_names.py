"""Catalog databases that expose a layer's published tables as views."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.operators.concurrency import run_concurrently


class Namespace:
    """A catalog database that makes one folder's tables queryable with SQL."""

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        self.name = name
        self._spark, self._path = spark, path

    def exists(self) -> bool:
        """Return whether the database exists; raise ValueError if it belongs to another folder."""
        if not self._spark.catalog.databaseExists(self.name):
            return False
        if self._spark.catalog.getDatabase(self.name).description != self._path:
            raise ValueError(f"the database {self.name} is not that of {self._path}")
        return True

    def create(self) -> None:
        """Create the database, recording the owning folder's path in its comment."""
        path = self._path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE DATABASE `{self.name}` COMMENT '{path}' LOCATION '{path}'"
        )

    def replace_views(self, view_queries: Mapping[str, str | None]) -> None:
        """Create or replace each view from its query, or drop it if the query is None."""
        commands = [
            (
                f"CREATE OR REPLACE VIEW `{self.name}`.{view} AS {query}"
                if query
                else f"DROP VIEW IF EXISTS `{self.name}`.{view}"
            )
            for view, query in view_queries.items()
        ]
        if commands:
            run_concurrently(
                self._spark,
                *(partial(self._spark.sql, command) for command in commands),
            )
