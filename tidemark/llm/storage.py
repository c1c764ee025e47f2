"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

__all__ = ["documents", "key_side", "materialize"]


#: Rows of one number each that every executor may hold.
BROADCAST_ROWS = 1 << 20


def key_side(keys: DataFrame) -> DataFrame:
    """A materialized one-column table as the filtering side of a join.

    Up to ``BROADCAST_ROWS`` rows it is broadcast, so that the texts on the
    other side stay where they are; a larger one is joined by shuffle.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def documents(spark, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
