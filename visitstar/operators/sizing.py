"""Materialising and size-checked broadcasting of small sides of joins."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, new_work_dir

log = logging.getLogger(__name__)

# A broadcast side must fit in every executor's memory; 2 million narrow
# dimension rows is a few hundred MB at most. A session can change the bound
# with this setting.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_ROWS_CONF = "spark.visitstar.maxBroadcastRows"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later actions and joins read the stored result instead of recomputing
    the plan, and a lost executor does not force a recompute from the raw
    inputs.
    """
    checkpoint_root(df.sparkSession)
    # A reliable checkpoint writes its input in a second job; caching first
    # keeps that second job from recomputing the plan.
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored


def store_columns(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into compressed Parquet below the checkpoint folder and read it back.

    For large results: ``materialize`` stores whole rows uncompressed, several times as
    many bytes, and a reader of these files takes only the columns it uses.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_checked(df: DataFrame, max_rows: int | None = None, what: str = "table") -> DataFrame:
    """Broadcast ``df`` only when its row count is at most ``max_rows``.

    The bound defaults to the session setting ``spark.visitstar.maxBroadcastRows``
    or 2 million rows. The count is one cheap job over an already small or
    stored relation. Above the bound the frame is returned as is and Spark
    plans a shuffle join (adaptive execution may still pick a broadcast from
    runtime sizes, and splits skewed join keys).
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, str(DEFAULT_MAX_BROADCAST_ROWS)))
    rows = df.count()
    if rows <= max_rows:
        return F.broadcast(df)
    log.warning("%s has %d rows, above %d: joining without broadcast", what, rows, max_rows)
    return df
