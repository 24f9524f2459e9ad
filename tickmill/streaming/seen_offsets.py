"""Drop exported copies of messages from a stream, remembering offsets as ranges.

A message that was seen is one number inside a range, so the state of a topic partition without gaps stays
at one range per block of offsets, however many messages pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor

from tickmill.operators.offset_ranges import block_of
from tickmill.sources.topics import ENVELOPE, ENVELOPE_COLUMNS

# Ship this module's code to Python workers, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def add_offsets(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sorted, separate ranges (rows of first and last) that also cover `offsets`."""
    both = np.concatenate([ranges, np.stack([offsets, offsets], axis=1)])
    both = both[np.argsort(both[:, 0], kind="stable")]
    reached = np.maximum.accumulate(both[:, 1])
    new = np.append(True, both[1:, 0] > reached[:-1] + 1)
    starts = np.flatnonzero(new)
    return np.stack([both[starts, 0], reached[np.append(starts[1:], len(both)) - 1]], axis=1)


def unseen(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which offsets are in no range and not repeated before in `offsets`."""
    first = np.zeros(len(offsets), bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    if len(ranges):
        at = np.searchsorted(ranges[:, 0], offsets, side="right") - 1
        first &= (at < 0) | (offsets > ranges[at, 1])
    return first


class SeenOffsets(StatefulProcessor):
    """Passes each message of a block of offsets once."""

    def init(self, handle) -> None:
        self.ranges = handle.getListState("ranges", "first long, last long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ranges = np.array(list(self.ranges.get()), np.int64).reshape(-1, 2)
        for batch in rows:
            offsets = batch["offset"].to_numpy(np.int64)
            new = unseen(ranges, offsets)
            if new.any():
                ranges = add_offsets(ranges, offsets[new])
                yield batch.loc[new, ENVELOPE_NAMES]
        self.ranges.put([tuple(r) for r in ranges.tolist()])

    def close(self) -> None:
        pass


ENVELOPE_NAMES = list(ENVELOPE_COLUMNS)


def distinct_stream(envelopes: DataFrame) -> DataFrame:
    """The envelopes of a stream, each topic, partition and offset once, however late a copy comes.

    Start the query inside `tickmill.session.keyed_state`.
    """
    return (envelopes.select(*ENVELOPE_COLUMNS, block_of("offset").alias("block"))
            .groupBy("topic", "partition", "block")
            .transformWithStateInPandas(SeenOffsets(), ENVELOPE, "Append", "None"))
