"""Bounded per-key summaries, kept in Spark's state store.

Houses are updated in random order, so looking them up in a file-based table needs a full scan. The
state store supports lookups by key, but each state entry passed to Python costs a call. Keys are
therefore hashed into buckets, and the keys in a bucket are stored and reduced together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Reduces rows for any number of keys (the first column) to a few rows per key. It must support
# partial aggregation: reducing subsets first must not change the result.
Reducer = Callable[[np.ndarray], np.ndarray]

# Keeps each bucket under 1 MB at 100 million summary rows.
NUM_BUCKETS = 4096


def compute_running_summaries(
    stream: DataFrame, reducer: Reducer, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Emit a ``summary`` for each key in a micro-batch: the result of ``reducer`` over all its rows so far.

    ``stream`` must contain only non-null bigint columns. Each Arrow batch is reduced before the
    shuffle, so even a hot key with a third of the rows shuffles only its partial summaries. A
    micro-batch reads and writes only the buckets it affects. ``num_buckets`` cannot change once
    the stream has started.
    """
    key_col, *value_cols = columns = stream.columns
    arrays_ddl = ", ".join(f"{col_name} array<bigint>" for col_name in value_cols)

    def reduce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pd.DataFrame(reducer(batch.to_numpy()), columns=columns)
            for batch in batches
        )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        summary = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, len(columns))
        updated_keys = np.empty(0, np.int64)
        for batch in batches:
            new_rows = batch.to_numpy()[:, : len(columns)]
            summary = reducer(np.vstack([summary, new_rows]))
            updated_keys = np.union1d(updated_keys, new_rows[:, 0])
        state.update((summary.tobytes(),))
        updated_rows = summary[np.isin(summary[:, 0], updated_keys)]
        updated_rows = updated_rows[np.argsort(updated_rows[:, 0], kind="stable")]
        keys, start_offsets = np.unique(updated_rows[:, 0], return_index=True)
        row_ranges = list(pairwise([*start_offsets.tolist(), len(updated_rows)]))
        values = (
            [column[start:end] for start, end in row_ranges]
            for column in updated_rows.T[1:].tolist()
        )
        yield pd.DataFrame(dict(zip(columns, [keys, *values])))

    updated_df = (
        stream.mapInPandas(reduce_batches, stream.schema)
        .withColumn("_bucket", F.pmod(F.xxhash64(key_col), F.lit(num_buckets)))
        .groupBy("_bucket")
        .applyInPandasWithState(
            update_state,
            f"{key_col} bigint, {arrays_ddl}",
            "summary binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return updated_df.select(key_col, F.arrays_zip(*value_cols).alias("summary"))
