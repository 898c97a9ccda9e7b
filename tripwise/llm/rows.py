"""Whole input rows carried through an operator, so that its own columns cannot clash with theirs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame) -> DataFrame:
    """``df`` with each row in the one column ``document``."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("document"))


def schema_with(df: DataFrame, columns: str) -> str:
    """The schema of ``packed`` rows followed by ``columns``, as DDL."""
    return f"document {df.schema['document'].dataType.simpleString()}, {columns}"


def field(batch: pa.RecordBatch, name: str) -> pa.Array:
    """One input column of a batch of packed rows."""
    return batch.column("document").field(name)


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The packed rows of ``batch`` followed by ``columns``."""
    return pa.record_batch([batch.column("document"), *columns.values()], names=["document", *columns])
