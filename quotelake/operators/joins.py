"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import work_root

# Rows up to which a side derived from an aggregate (one row per hour, producer, ...) is
# broadcast to every task; above it the join shuffles both sides on the key instead.
BROADCAST_ROW_LIMIT = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's reliable checkpoint folder.

    Later uses read the written rows instead of running the plan again, and a lost
    executor costs a re-read, not a recomputation from the sources.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, materialized: bool = False
) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``limit`` rows, else unchanged.

    ``df`` is materialised first, so its plan, typically an aggregate over a large input,
    runs once for the size check and the join; ``materialized`` skips that step for a
    side that already reads materialised rows and is cheap to compute again.
    """
    done = df if materialized else materialize(df)
    small = done.limit(limit + 1).count() <= limit
    return F.broadcast(done) if small else done
