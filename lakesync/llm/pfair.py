"""Pfair (proportionate fair) scheduling of data sources (Baruah, Cohen, Plaxton and Varvel, 1996).

A schedule is a sequence of slots, each assigned one block of one source. Block k (zero-based) of a source with
weight w is released at slot floor(k / w) and is due before slot ceil((k + 1) / w). Each slot gets the released
block with the earliest deadline. All deadlines are met, so after any t slots the number of blocks scheduled for
a source differs from t * w by less than one.

The schedule is split into frames, which Spark computes in parallel. This requires knowing which blocks are
pending at the start of each frame. The *backlog* (the number of pending blocks) at any slot depends only on the
weights. Of the blocks released by a given slot, the number still pending is bounded by the minimum backlog since
that slot, and the pending blocks are those with the latest deadlines.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.sources.inline import create_inline_dataframe

# Slots per frame. Bounds the rows a task holds in memory, unless there are more sources than this.
FRAME_SLOTS = 1 << 17

_FRAME_STATE_COLUMNS = ("source", "block", "backlog")
_SCHEDULE_COLUMNS = ("source", "block", "release", "deadline", "slot")
_MAX_LONG = 2**63 - 1


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with exactly the same proportions as ``weights``."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    if not (total := sum(exact_weights)):
        return [0] * len(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [weight * period // total for weight in exact_weights]


class Pfair:
    """Pfair scheduler for sources indexed by position in ``weights``. ``sources`` lists those with nonzero weight."""

    def __init__(self, weights: Sequence[float]):
        self.shares = to_integer_shares(weights)
        self.period = sum(self.shares)
        self.sources = [source for source, share in enumerate(self.shares) if share]

    def release(self, source: int, block: int) -> int:
        """Return the earliest slot in which the block can be scheduled."""
        return block * self.period // self.shares[source]

    def deadline(self, source: int, block: int) -> int:
        """Return the block's deadline slot (exclusive)."""
        return -(-(block + 1) * self.period // self.shares[source])

    def schedule(
        self, spark: SparkSession, slots: int, frame_slots: int = FRAME_SLOTS
    ) -> DataFrame:
        """Build the schedule for these sources with :func:`schedule_sources`."""
        shares = ((source, str(self.shares[source])) for source in self.sources)
        return schedule_sources(
            create_inline_dataframe(spark, shares, "source long, share string"),
            slots,
            frame_slots,
        )

    def least_backlogs(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield each source, its last block released before ``end``, and the minimum backlog.

        The minimum is taken since that block's release or since ``start``, whichever is later.
        """
        releases = np.array(
            [release - start for release, _, _ in self._releases(start, end)], np.int64
        )
        initial_backlog = (
            sum(self._released(source, start) for source in self.sources) - start
        )
        backlog = np.cumsum(
            np.r_[initial_backlog, np.bincount(releases, minlength=end - start) - 1]
        )
        suffix_min = np.minimum.accumulate(backlog[::-1])[::-1]
        for source in self.sources:
            block = self._released(source, end) - 1
            yield source, block, int(
                suffix_min[max(self.release(source, block) + 1 - start, 0)]
            )

    def fill(
        self, start: int, end: int, frame_state: Iterable[tuple[int, int, int]] = ()
    ) -> Iterator[tuple[int, ...]]:
        """Yield the :meth:`schedule` rows for slots [start, end), given the :meth:`least_backlogs` up to ``start``."""
        ready_queue: list[tuple[int, int, int]] = []
        for source, block, backlog in sorted(
            frame_state, key=lambda entry: self.release(*entry[:2])
        ):
            heapq.heappush(ready_queue, (self.deadline(source, block), source, block))
            if len(ready_queue) > backlog:
                heapq.heappop(ready_queue)
        arrivals = defaultdict(list)
        for release, source, block in self._releases(start, end):
            arrivals[release].append((self.deadline(source, block), source, block))
        for slot in range(start, end):
            for arrival in arrivals.pop(slot, ()):
                heapq.heappush(ready_queue, arrival)
            deadline, source, block = heapq.heappop(ready_queue)
            yield source, block, self.release(source, block), min(
                deadline, _MAX_LONG
            ), slot

    def _released(self, source: int, slot: int) -> int:
        """Count the source's blocks released before ``slot``."""
        return -(-slot * self.shares[source] // self.period)

    def _releases(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        for source in self.sources:
            for block in range(
                self._released(source, start), self._released(source, end)
            ):
                yield self.release(source, block), source, block


def schedule_sources(
    shares: DataFrame, slots: int, frame_slots: int = FRAME_SLOTS
) -> DataFrame:
    """Return the ``source``, ``block``, ``release`` and ``deadline`` for each ``slot`` below ``slots``.

    ``shares`` has one row per ``source`` with a positive ``share``, given as a number or a numeric string. These
    rows are replicated to every frame. Deadline ties are broken by source in ascending order. ``frame_slots`` does
    not affect the result.
    """

    def compute_frame_state(frame: pa.Table) -> pa.Table:
        frame, pfair, start = _read_frame(frame)
        state = _to_arrow_columns(
            pfair.least_backlogs(max(start - frame_slots, 0), start),
            _FRAME_STATE_COLUMNS,
        )
        return frame.append_column("block", [state["block"]]).append_column(
            "backlog", [state["backlog"]]
        )

    def schedule_frame(frame: pa.Table) -> pa.Table:
        frame, pfair, start = _read_frame(frame)
        state = zip(
            pfair.sources, frame["block"].to_pylist(), frame["backlog"].to_pylist()
        )
        assignments = _to_arrow_columns(
            pfair.fill(start, min(start + frame_slots, slots), state), _SCHEDULE_COLUMNS
        )
        return pa.table(
            {**assignments, "source": frame["source"].take(assignments["source"])}
        )

    # This is compute-heavy on little data, so set the partition count explicitly instead of leaving it to AQE.
    num_partitions = min(
        slots // frame_slots + 1,
        int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    source_ddl = f"source {dict(shares.dtypes)['source']}"
    starts_expr = (
        f"explode(sequence(0L, {max(slots - 1, 0)}L, {frame_slots}L)) AS start"
    )
    frames = (
        shares.selectExpr("source", "string(share) AS share", starts_expr)
        .repartition(num_partitions, "start")
        .groupBy("start")
    )
    states = frames.applyInArrow(
        compute_frame_state,
        f"{source_ddl}, share string, start long, {_to_schema_ddl(_FRAME_STATE_COLUMNS[1:])}",
    )
    block_window = Window.partitionBy("source", "block").orderBy("start")
    states = states.withColumn(
        "backlog", F.min("backlog").over(block_window)
    ).repartition(num_partitions, "start")
    return states.groupBy("start").applyInArrow(
        schedule_frame, f"{source_ddl}, {_to_schema_ddl(_SCHEDULE_COLUMNS[1:])}"
    )


def _read_frame(frame: pa.Table) -> tuple[pa.Table, Pfair, int]:
    """Return the frame sorted by source, a scheduler for its sources, and its first slot."""
    frame = frame.sort_by("source")
    return (
        frame,
        Pfair(list(map(Fraction, frame["share"].to_pylist()))),
        frame["start"][0].as_py(),
    )


def _to_arrow_columns(
    rows: Iterable[tuple[int, ...]], names: Sequence[str]
) -> dict[str, pa.Array]:
    return dict(zip(names, map(pa.array, np.fromiter(rows, (np.int64, len(names))).T)))


def _to_schema_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in names)
