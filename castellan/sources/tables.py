"""Access to the input tables of a job.

Jobs take ``source``: either a folder holding ``<name>.parquet`` tables, or a
mapping of table name to DataFrame (catalog tables, JDBC reads, test frames).
Parquet reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Name → DataFrame lookup over a folder of parquet tables or given frames."""

    def __init__(self, spark: SparkSession, source: "str | Mapping[str, DataFrame] | Tables"):
        self.spark = spark
        if isinstance(source, Tables):
            self._root, self._frames = source._root, dict(source._frames)
        elif isinstance(source, Mapping):
            self._root, self._frames = None, dict(source)
        else:
            self._root, self._frames = str(source).rstrip("/"), {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._root is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = self.spark.read.parquet(f"{self._root}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    @property
    def root(self) -> str | None:
        return self._root


def tables(spark: SparkSession, source) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, source)
