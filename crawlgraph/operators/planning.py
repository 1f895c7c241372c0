"""Helpers for building long chains of projections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def backup_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Copy ``columns`` to prefixed names so that intermediate columns with the same names cannot overwrite them."""
    return df.withColumns({f"_aside_{name}": F.col(name) for name in columns})


def restored(columns: Sequence[str]) -> list[Column]:
    """Return the columns saved by :func:`backup_columns`, aliased to their original names."""
    return [F.col(f"_aside_{name}").alias(name) for name in columns]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each once per row regardless of how it is used downstream.

    Catalyst pushes a filter below a projection by inlining the projected expression, so filtering on a
    parsed column parses every row again. A generator's output acts as a barrier to this predicate pushdown.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_columns,
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
