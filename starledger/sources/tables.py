"""Declared-schema access to the source extracts.

Each source table is one Parquet file or folder named ``<table>.parquet``
under a source folder. Reads check that the columns a job needs exist
(an absent column would otherwise read as NULL without warning) and cast
every column to its declared type.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.schemas import SOURCE_SCHEMAS


class MissingColumnError(ValueError):
    """A source lacks a column that the job requires."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, required: Iterable[str] | None = None,
            table: str = "table") -> DataFrame:
    """Select ``schema``'s columns from ``df`` cast to the declared types.

    Columns listed in ``required`` (default: every declared column) must be
    present; optional declared columns that are absent become typed NULLs.
    """
    present = set(df.columns)
    needed = [f.name for f in schema] if required is None else list(required)
    missing = [c for c in needed if c not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    cols = []
    for field in schema:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, source_dir: str, name: str,
                required: Iterable[str] | None = None) -> DataFrame:
    """Read one source table with its declared schema.

    Without ``required`` the declared schema is handed to the reader, so
    no job runs to infer it. With ``required`` the file's own schema is
    read first and the listed columns must be present in it (a declared
    column that is absent from the files would otherwise read as NULL)."""
    schema = SOURCE_SCHEMAS[name]
    path = table_path(source_dir, name)
    if required is None:
        return spark.read.schema(schema).parquet(path)
    return conform(spark.read.parquet(path), schema, required, name)


class SourceTables:
    """Lazy, declared-schema handles on the tables of one source folder
    (or of any other source, through ``loader``, which maps a table name to
    a DataFrame that is then checked and cast to the declared schema).

    ``src.order_lines`` reads ``order_lines.parquet`` the first time it is
    used and returns the same DataFrame afterwards. Reading is cheap (only
    the footer is touched), and Catalyst prunes unused columns, so the
    handles can be passed around freely.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 required: dict[str, Iterable[str]] | None = None,
                 loader: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._required = required or {}
        self._loader = loader
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self._loader is not None:
                self._cache[name] = conform(self._loader(name), SOURCE_SCHEMAS[name],
                                            self._required.get(name), name)
            else:
                self._cache[name] = read_source(self.spark, self.source_dir, name,
                                                self._required.get(name))
        return self._cache[name]

    def override(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (conformed to the declared schema) as table ``name``,
        for instance a table read back from a CSV dump."""
        self._cache[name] = conform(df, SOURCE_SCHEMAS[name], self._required.get(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def preview_source_rows(spark: SparkSession, source_dir: str, table: str = "order_headers",
                        n: int = 10) -> DataFrame:
    """Connection check: up to ``n`` rows of a source table, all columns
    unchanged, in no particular order. The limit is pushed to the scan, so
    only the first file splits are read."""
    if n < 0:
        raise ValueError("n must be non-negative")
    return read_source(spark, source_dir, table).limit(n)
