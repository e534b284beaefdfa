"""A warehouse that always shows the tables of its last complete load.

Every load writes new folders, ``<root>/<table>/load=<id>``, and never touches
those of earlier loads. When all of them are written, one small file in
``<root>/commits`` names the loads that make up each table. It appears in one
step, so readers see either the old tables or the new ones, and a load that stops
at any point leaves the warehouse as it was. A load can replace a table or add
rows to it.

One load runs at a time. Folders that no commit names any more can be deleted
once nobody reads an older version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.sources.warehouse import is_missing_path, table_location

COMMIT_SCHEMA = "version long, table_name string, loads array<string>, columns string"


class StoredTables:
    """The tables of the warehouse ``root`` as its last commit names them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.version, self._tables = 0, {}
        try:
            commits = spark.read.schema(COMMIT_SCHEMA).json(table_location(root, "commits"))
            last = commits.agg(F.max("version")).first()[0]
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            last = None
        if last is not None:
            rows = commits.where(F.col("version") == last).collect()  # one for each table
            self.version = last
            self._tables = {r.table_name: (list(r.loads), r.columns) for r in rows}
            if len(rows) != len(self._tables):
                raise RuntimeError(f"two loads wrote version {last} of {root} at once")

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        """All rows of a stored table."""
        if table not in self:
            raise FileNotFoundError(f"no table {table} in {self.root}")
        loads, columns = self._tables[table]
        base = table_location(self.root, table)
        schema = T.StructType.fromJson(json.loads(columns))
        return (self.spark.read.schema(schema).option("basePath", base)
                .parquet(*[f"{base}/load={load}" for load in loads]).select(*schema.names))

    def load(self) -> Load:
        """Begin a load on top of this version."""
        return Load(self)


class Load:
    """Tables written for the next version; :meth:`commit` makes them visible."""

    def __init__(self, before: StoredTables):
        self.before, self.id = before, uuid.uuid4().hex
        self._tables = dict(before._tables)

    def _write(self, df: DataFrame, table: str, partition_by: Sequence[str], earlier: list[str]) -> None:
        path = f"{table_location(self.before.root, table)}/load={self.id}"
        df.write.partitionBy(*partition_by).parquet(path)
        self._tables[table] = ([*earlier, self.id], df.schema.json())

    def replace(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        """``df`` becomes the whole table."""
        self._write(df, table, partition_by, [])

    def add(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        """Append ``df``, which has the stored table's columns, to it."""
        self._write(df, table, partition_by, self._tables[table][0])

    def written(self, table: str) -> DataFrame:
        """The table as it will be after the commit."""
        after = StoredTables.__new__(StoredTables)
        after.spark, after.root, after._tables = self.before.spark, self.before.root, self._tables
        return after.read(table)

    def commit(self) -> StoredTables:
        """Switch all tables to this load in one step."""
        before = self.before
        rows = [(before.version + 1, name, loads, columns)
                for name, (loads, columns) in self._tables.items()]
        (before.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").json(table_location(before.root, "commits")))
        return StoredTables(before.spark, before.root)
