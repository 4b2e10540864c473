"""The most frequent values of every sliding window, without a row per value and window.

Counting a value in each window that covers it makes size/slide rows of every pane, 120 for ten minutes sliding by five
seconds, which must all be shuffled and sorted to rank them. Here time is cut into blocks of windows instead. A pane goes
to the blocks that its windows lie in, mostly one, and a task adds up one block at a time and keeps the leaders of its
windows. What is shuffled and written therefore grows with the panes, not with their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkiln.functions.time import from_micros
from eventkiln.operators.windows import expansion_parallelism

BLOCK = 4
"""Length of a block in window sizes."""
CELLS = 1 << 21
"""Counts, of one value in one window each, that a task holds at once."""


class _Leaders:
    """The ``n`` greatest counts of each window of a block, from values that come in ascending order."""

    def __init__(self, block: int, windows: int, n: int) -> None:
        self.block, self.n = block, n
        self.counts = np.zeros((n, windows), np.int64)
        self.values = np.full((n, windows), None, object)

    def add(self, counts: np.ndarray, values: np.ndarray) -> None:
        """Take ``counts`` per value and window. Of equal counts the first stays ahead, which has the smaller value."""
        every = np.concatenate([self.counts, counts])
        at = np.arange(every.shape[1])
        before = self.values.copy()
        for k in range(self.n):
            best = every.argmax(0)
            self.counts[k] = every[best, at]
            every[best, at] = -1
            self.values[k] = np.where(best < self.n, before[np.minimum(best, self.n - 1), at], values[np.maximum(best - self.n, 0)])


def top_per_window(panes: DataFrame, value: str, size_us: int, slide_us: int, n: int, name: str = "n") -> DataFrame:
    """``(window_end, rank, value, name)``: the ``n`` values of greatest weight in every window, ties by value ascending.

    ``panes`` has a weight ``_w`` above 0 per text ``value`` and range ``_lo`` to ``_hi`` of window starts, as
    :func:`~eventkiln.operators.windows.window_panes` gives them. Only windows with a counted row appear.
    """
    width = BLOCK * -(-size_us // slide_us)
    span = F.lit(width * slide_us)
    block = F.explode(F.sequence(F.floor(F.col("_lo") / span), F.floor(F.col("_hi") / span)))
    spread = panes.select(block.alias("block"), F.col(value).alias("value"), "_lo", "_hi", "_w")
    low, high = (F.floor((F.col(c) - F.col("block") * span) / F.lit(slide_us)) for c in ("_lo", "_hi"))
    dealt = spread.select("block", "value", F.greatest(low, F.lit(0)).alias("low"), F.least(high, F.lit(width - 1)).alias("high"), "_w")
    dealt = dealt.repartition(expansion_parallelism(panes), "block").sortWithinPartitions("block", "value")

    def finished(leaders: _Leaders) -> pa.RecordBatch:
        rank, window = np.nonzero(leaders.counts > 0)
        end = (leaders.block * width + window) * slide_us + size_us
        columns = [end, (rank + 1).astype(np.int32), pa.array(leaders.values[rank, window], pa.string()), leaders.counts[rank, window]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window_end", "rank", value, name])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders: _Leaders | None = None
        kept: tuple[str | None, np.ndarray] | None = None  # the last value of the batch before, which may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks, low, high, weight = (batch.column(k).to_numpy() for k in (0, 2, 3, 4))
            names = batch.column(1).dictionary_encode()
            code = pc.fill_null(names.indices, -1).to_numpy()
            texts = np.array([*names.dictionary.to_pylist(), None], object)
            fresh = np.flatnonzero(np.concatenate([[True], (blocks[1:] != blocks[:-1]) | (code[1:] != code[:-1])]))
            of = np.repeat(np.arange(len(fresh)), np.diff(np.append(fresh, len(blocks))))
            edges = np.flatnonzero(np.concatenate([[True], blocks[fresh[1:]] != blocks[fresh[:-1]]]))
            for first, last in zip(edges, np.append(edges[1:], len(fresh))):
                own = int(blocks[fresh[first]])
                if leaders is None or leaders.block != own:
                    if leaders is not None:
                        leaders.add(kept[1][None], np.array([kept[0]], object))
                        yield finished(leaders)
                    leaders, kept = _Leaders(own, width, n), None
                for start in range(first, last, max(1, CELLS // width)):
                    end = min(start + max(1, CELLS // width), last)
                    rows = slice(fresh[start], fresh[end] if end < len(fresh) else len(blocks))
                    steps = np.zeros((end - start, width + 1), np.int64)
                    np.add.at(steps, (of[rows] - start, low[rows]), weight[rows])
                    np.add.at(steps, (of[rows] - start, high[rows] + 1), -weight[rows])
                    counts, values = steps.cumsum(1)[:, :width], texts[code[fresh[start:end]]]
                    if kept is not None and kept[0] == values[0]:
                        counts[0] += kept[1]
                    elif kept is not None:
                        leaders.add(kept[1][None], np.array([kept[0]], object))
                    if len(values) > 1:
                        leaders.add(counts[:-1], values[:-1])
                    kept = values[-1], counts[-1].copy()
        if leaders is not None:
            leaders.add(kept[1][None], np.array([kept[0]], object))
            yield finished(leaders)

    found = dealt.mapInArrow(rank, f"window_end long, rank int, {value} string, {name} long")
    return found.withColumn("window_end", from_micros(F.col("window_end")))
