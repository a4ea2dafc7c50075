"""Cutting lineage in iterative jobs.

An iterative DataFrame loop grows its plan every round. State is cut with
a reliable checkpoint in the session's checkpoint folder, so a lost
executor recomputes only from the last checkpoint. The input is persisted
first so that the checkpoint writes the computed rows instead of computing
them a second time, and unpersisted right after.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from mailgraph.config import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of `df`, computed once."""
    checkpoint_root(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def pinned(df: DataFrame) -> DataFrame:
    """`df` persisted and materialized, for a short-lineage input that every
    round of a loop reads (its known partitioning is kept, so joins on it
    need no new shuffle)."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df
