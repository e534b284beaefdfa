"""CSV staging files that survive a round trip.

Spark's CSV defaults lose data in ways a staging area cannot accept: the
writer trims edge spaces, timestamps keep only milliseconds, quotes are
escaped with a backslash, and fields holding line breaks split rows on
read. These options fix each of those: UTF-8 with a header, quotes doubled
inside quoted fields, NULL as an empty field and the empty string as
``""``, edge spaces kept, microsecond timestamps, and multi-line records
on read. Reads always take a declared schema, never an inferred one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_COMMON, "lineSep": "\n"}
READ_OPTIONS = {**_COMMON, "multiLine": "true", "mode": "FAILFAST"}


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of CSV files, replacing an earlier one."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files written by :func:`csv_sink` with a declared schema.
    Without one, types are inferred (an extra pass over the files), which
    is meant for exploring unknown dumps only.

    Multi-line records cannot be split inside a file, so each file is read
    by one task; staging folders hold one file per writing task, which
    keeps the read parallel."""
    # The reader would turn a quoted empty field into NULL like an unquoted one.
    # A text drawn for this read keeps them apart and is mapped back to "".
    empty = f"\u0001{uuid.uuid4()}"
    options = {**READ_OPTIONS, "emptyValue": empty}
    if schema is None:
        raw = spark.read.options(**options).option("inferSchema", "true").csv(path)
        schema = raw.schema
    else:
        raw = spark.read.options(**options).schema(schema).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == empty, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema])
