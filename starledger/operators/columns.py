"""Column-level operators for conforming source tables to warehouse names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep exactly ``columns`` in this order; a missing one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def project_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the requested columns that exist, in the requested order."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in columns if c in present])


def conform_names(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to warehouse names; names absent from ``df``
    are ignored. Renaming happens before any union, because Spark resolves
    names case-insensitively and would otherwise match ``Quantity`` with
    ``quantity``."""
    present = set(df.columns)
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in present})
