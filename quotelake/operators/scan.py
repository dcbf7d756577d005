"""Sequential scans over a time-ordered table, run as parallel blocks with a carry.

Some reports are recurrences over the whole history in time order (an exponentially
weighted mean, the previous row with data). Rather than one global window, which puts
every row in a single task, the rows are cut into fixed time blocks (for hourly data a
30-day block holds at most 720 rows). A first pass summarises each block on its own; the
Spark driver folds the small per-block summaries in time order to get the state entering each
block; a second pass scans every block from its entering state. Both passes run one task
per block, and the Spark driver only ever sees one summary per block.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.timefn import floor_epoch, ntz_to_epoch
from quotelake.operators.joins import materialize

# Hourly rows per block: 30 days.
BLOCK_SECONDS = 30 * 86400


def block_scan(
    df: DataFrame,
    time_col: str,
    summarize: Callable[[pd.DataFrame], Any],
    combine: Callable[[Any, Any], Any],
    scan: Callable[[pd.DataFrame, Any], pd.DataFrame],
    schema: str,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Run ``scan`` over ``df`` in ``time_col`` order, carrying state across blocks.

    ``summarize(block)`` condenses a sorted block into a JSON-serialisable summary;
    ``combine(state, summary)`` gives the state after a block from the state before it
    (``None`` before the first block); ``scan(block, state)`` returns the output rows of a
    sorted block given its entering state. The blocks hold ``time_col`` in epoch seconds.
    """
    # Whole seconds, as pandas times end in the year 2262.
    timed = df.withColumn(time_col, ntz_to_epoch(F.col(time_col)))
    blocked = materialize(timed.withColumn("__block", floor_epoch(F.col(time_col), block_seconds)))

    def _summaries(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time_col, kind="stable")
        return pd.DataFrame(
            {"block": [int(pdf["__block"].iloc[0])], "summary": [json.dumps(summarize(pdf))]}
        )

    summaries = (
        blocked.groupBy("__block")
        .applyInPandas(_summaries, "block long, summary string")
        .orderBy("block")
        .collect()
    )
    state = None
    entering: dict[int, Any] = {}
    for row in summaries:
        entering[row["block"]] = state
        state = combine(state, json.loads(row["summary"]))

    def _scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time_col, kind="stable")
        return scan(pdf.drop(columns="__block"), entering.get(int(pdf["__block"].iloc[0])))

    return blocked.groupBy("__block").applyInPandas(_scan, schema)


def iter_rows(pdf: pd.DataFrame, cols: list[str]) -> Iterator[tuple]:
    """Rows of ``pdf`` as tuples of Python values (NaN-safe, None for nulls)."""
    sub = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    return sub.itertuples(index=False, name=None)
