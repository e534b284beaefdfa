"""Text dumps of unknown layout: columns are found by their headings, and every
value must be what its column is declared to hold.

A dump is one comma-separated UTF-8 file, or a folder of them, each with a heading
line. Quoted fields may hold commas, line breaks and doubled quotes; an empty field
is NULL. Because a record may span lines, one file is read by one task: large dumps
should come in several files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.expressions import normalize_int, parse_order_date
from starledger.operators.columns import conform_names, project_columns, project_existing

OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
           "nullValue": "", "emptyValue": "", "mode": "FAILFAST"}
#: How the text of each kind of column becomes a value; NULL if it can't be read.
KINDS = {
    "id": lambda text: normalize_int(text, "long"),
    "number": lambda text: text.try_cast("double"),
    "time": lambda text: parse_order_date(text),
    "text": lambda text: text,
}


def strictly(text: Column, kind: str, name: str) -> Column:
    """The value of a text column; text that can't be read stops the run."""
    value = KINDS[kind](text)
    problem = F.raise_error(F.concat(F.lit(f"{name}: no {kind}: "), text))
    return F.when(text.isNotNull() & value.isNull(), problem).otherwise(value)


def read_text_dump(spark: SparkSession, path: str, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """The ``columns`` of a dump, which map a heading to a name and a kind (``id``,
    ``number``, ``time`` or ``text``). They may stand in any order, among others; a
    missing one is an error. An id written as ``2.0`` is 2."""
    raw = spark.read.options(**OPTIONS).csv(path)
    names = {heading: name for heading, (name, _) in columns.items()}
    found = project_columns(conform_names(project_existing(raw, list(names)), names), list(names.values()))
    return found.select(*[strictly(F.col(name), kind, name).alias(name) for name, kind in columns.values()])
