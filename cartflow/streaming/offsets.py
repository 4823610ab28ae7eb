"""Once-per-offset consumption of a topic read as files.

A topic source such as Kafka tracks consumed offsets itself, so a restarted
query resumes after the last committed one. A topic kept as files has no
such bookkeeping: after a restart the folder can hold messages already
consumed (a batch that was read again because it was never committed). This
operator gives the file-backed stream the broker's guarantee: a message,
identified by ``(topic, partition, offset)``, passes at most once for the
life of the checkpoint.

State is one short list of consumed offset ranges (``[first, last]`` pairs;
a sound topic needs one) per block of ``BLOCK`` consecutive offsets of a topic
partition, kept in the streaming state store of the query's checkpoint. It
therefore survives restarts and lost executors, and stays a few bytes per
million messages. Grouping by block rather than by whole partition spreads a
hot partition's batch over several tasks.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SCHEMA = T.StructType([T.StructField("ranges", T.StringType())])
BLOCK = 1 << 16

# Ship this module's functions to the Python workers by value, so executors
# need only pandas and numpy, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _runs(offsets: np.ndarray) -> list[list[int]]:
    """Sorted unique offsets as ``[first, last]`` runs of consecutive values (vectorised)."""
    if offsets.size == 0:
        return []
    breaks = np.flatnonzero(np.diff(offsets) > 1)
    starts = np.concatenate(([offsets[0]], offsets[breaks + 1]))
    ends = np.concatenate((offsets[breaks], [offsets[-1]]))
    return [[int(a), int(b)] for a, b in zip(starts, ends)]


def _merge(ranges: list[list[int]], more: list[list[int]]) -> list[list[int]]:
    """Union of two lists of ranges, neighbours joined."""
    merged: list[list[int]] = []
    for lo, hi in sorted(ranges + more):
        if merged and lo <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], hi)
        else:
            merged.append([lo, hi])
    return merged


def _consumed(offsets: np.ndarray, ranges: list[list[int]]) -> np.ndarray:
    """Whether each offset falls in a consumed range (binary search over the ranges)."""
    if not ranges:
        return np.zeros(offsets.shape, dtype=bool)
    lo = np.array([r[0] for r in ranges], dtype=np.int64)
    hi = np.array([r[1] for r in ranges], dtype=np.int64)
    idx = np.searchsorted(lo, offsets, side="right") - 1
    ok = idx >= 0
    inside = np.zeros(offsets.shape, dtype=bool)
    inside[ok] = offsets[ok] <= hi[idx[ok]]
    return inside


def _filter_group(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = json.loads(state.get[0]) if state.exists else []
    changed = False
    for pdf in pdfs:
        offsets = pdf["offset"].to_numpy(dtype=np.int64)
        fresh = pdf[~_consumed(offsets, ranges)].drop_duplicates(subset=["offset"], keep="first")
        if len(fresh):
            ranges = _merge(ranges, _runs(np.sort(fresh["offset"].to_numpy(dtype=np.int64))))
            changed = True
            yield fresh.drop(columns=["_block"])
    if changed:
        state.update((json.dumps(ranges),))


def drop_consumed(messages: DataFrame) -> DataFrame:
    """Streaming topic messages, each ``(topic, partition, offset)`` passed at most once."""
    blocked = messages.withColumn("_block", F.floor(F.col("offset") / F.lit(BLOCK)))
    return blocked.groupBy("topic", "partition", "_block").applyInPandasWithState(
        _filter_group, messages.schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout,
    )
