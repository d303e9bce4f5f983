"""Swing high and low detection with the zigzag indicator, which ignores moves below a reversal threshold.

The zigzag is a state machine whose state is one candidate extreme, which may be arbitrarily old, so no
window function can express it. It can still be computed exactly in parallel over time blocks:

1. A block's incoming candidate is either retained throughout or replaced by one of the block's running
   highs or lows, and from that bar on the state depends only on the block. Each block lists those few
   entry points with their resulting exit states, which together form its state transitions.
2. A fold over these transitions, a few numbers per block, gives each block's actual incoming candidate.
3. Each block is scanned starting from that candidate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from barwright.functions.kernels import make_block_udf
from barwright.functions.prices import TICKS_PER_UNIT
from barwright.operators.returns import filter_positive_closes
from barwright.operators.timeline import BLOCK, BY_SERIES
from barwright.schemas import PRICE_TYPE, SERIES_KEY
from barwright.session import checkpoint

PEAK, TROUGH = 1, -1

# (time in microseconds, close in ticks). Integers keep every comparison exact.
Bar = tuple[int, int]
# The current unconfirmed extreme: (PEAK or TROUGH, time, price).
Candidate = tuple[int, int, int]

# Sentinel: a peak at price zero is always replaced by the first bar, which initializes the series.
_INITIAL_CANDIDATE = (PEAK, 0, 0)

_TRANSITIONS_SCHEMA = (
    "array<struct<entry array<bigint>, leaving array<bigint>, swings bigint>>"
)
_STATES_SCHEMA = (
    f"array<struct<{BLOCK} bigint, candidate array<bigint>, swings_before bigint>>"
)
_SWINGS_SCHEMA = "array<struct<kind int, time bigint, price bigint, confirmed bigint>>"


def find_swing_points(bars: DataFrame, reversal_pct: float = 2) -> DataFrame:
    """Return the alternating peaks and troughs of each series' positive closes, starting with a peak.

    A candidate is confirmed by the first close ``reversal_pct`` percent or more away from it in the
    opposite direction. The last candidate of a series is unconfirmed and is excluded.
    """
    if not 0 < reversal_pct < 100:
        raise ValueError("reversal_pct must lie strictly between 0 and 100")
    zigzag = Zigzag(*(Fraction(str(reversal_pct)) / 100).as_integer_ratio())
    blocks = checkpoint(
        filter_positive_closes(bars)
        .groupBy(BY_SERIES.block_key)
        .agg(
            collect_list(unix_micros("ts")).alias("times"),
            collect_list((col("close") * TICKS_PER_UNIT).cast("long")).alias("prices"),
        )
    )
    states = (
        blocks.withColumn(
            "passages",
            make_block_udf(zigzag.passages, _TRANSITIONS_SCHEMA)("times", "prices"),
        )
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list(struct(BLOCK, "passages"))).alias("blocks"))
        .select(
            *SERIES_KEY,
            inline(make_block_udf(zigzag.entering_states, _STATES_SCHEMA)("blocks")),
        )
    )
    swings = make_block_udf(zigzag.swings, _SWINGS_SCHEMA)(
        "candidate", "times", "prices"
    )
    return (
        BY_SERIES.attach(blocks, states)
        .select(
            *SERIES_KEY, "swings_before", posexplode(swings).alias("position", "swing")
        )
        .select(
            *SERIES_KEY,
            (col("swings_before") + col("position") + 1).cast("int").alias("swing_no"),
            when(col("swing.kind") == PEAK, "peak").otherwise("trough").alias("kind"),
            timestamp_micros("swing.time").alias("ts"),
            (col("swing.price").cast("decimal(18,0)") / TICKS_PER_UNIT)
            .cast(PRICE_TYPE)
            .alias("close"),
            timestamp_micros("swing.confirmed").alias("confirmed_ts"),
        )
    )


@dataclass(frozen=True)
class Zigzag:
    """The three zigzag steps, with a reversal threshold of ``numerator / denominator`` of the candidate's price."""

    numerator: int
    denominator: int

    def passages(
        self, times: np.ndarray, prices: np.ndarray
    ) -> list[tuple[Candidate, Candidate, int]]:
        """Return a block's state transitions: (entry candidate, exit candidate, swing count) per entry point."""
        bars = _sort_by_time(times, prices)
        transitions = []
        for position, kind in self._entry_points(bars):
            entry_candidate = (kind, *bars[position])
            exit_candidate, confirmed = self._walk(entry_candidate, bars[position:])
            transitions.append((entry_candidate, exit_candidate, len(confirmed)))
        return transitions

    def entering_states(
        self, blocks: Sequence[Mapping]
    ) -> list[tuple[int, Candidate, int]]:
        """Return the incoming candidate and prior swing count for each of a series' time-ordered blocks."""
        candidate = _INITIAL_CANDIDATE
        swing_count = 0
        states = []
        for block in blocks:
            states.append((block[BLOCK], candidate, swing_count))
            for transition in block["passages"]:
                kind, time, price = map(int, transition["entry"])
                next_candidate, confirmed = self._walk(candidate, [(time, price)])
                if next_candidate == (kind, time, price):
                    candidate = tuple(map(int, transition["leaving"]))
                    swing_count += len(confirmed) + transition["swings"]
                    break
        return states

    def swings(
        self, candidate: np.ndarray, times: np.ndarray, prices: np.ndarray
    ) -> list[tuple]:
        """Return the swings confirmed in a block, given its incoming ``candidate``."""
        return self._walk(tuple(candidate.tolist()), _sort_by_time(times, prices))[1]

    def _walk(
        self, candidate: Candidate, bars: Sequence[Bar]
    ) -> tuple[Candidate, list[tuple]]:
        """Scan ``bars`` and return the final candidate and the confirmed swings with their confirmation times."""
        kind, extreme_time, extreme_price = candidate
        confirmed = []
        for time, price in bars:
            retracement = (extreme_price - price) * kind
            if retracement < 0:
                extreme_time, extreme_price = time, price
            elif retracement * self.denominator >= extreme_price * self.numerator:
                confirmed.append((kind, extreme_time, extreme_price, time))
                kind = -kind
                extreme_time = time
                extreme_price = price
        return (kind, extreme_time, extreme_price), confirmed

    def _entry_points(self, bars: Sequence[Bar]) -> list[tuple[int, int]]:
        """Return the running highs and lows that can replace an incoming candidate, as ``(position, kind)``.

        While a block's range is too narrow for a reversal, only its highest and lowest bars matter. Once it
        is wide enough for a drop to confirm a peak, any incoming candidate has been replaced and the scan stops.
        """
        high = low = bars[0][1]
        narrow_range_extremes = {PEAK: 0, TROUGH: 0}
        wide_range_extremes = []
        for position, (_, price) in enumerate(bars):
            if low <= price <= high:
                continue
            kind = PEAK if price > high else TROUGH
            high, low = max(high, price), min(low, price)
            scaled_range = (high - low) * self.denominator
            if scaled_range < low * self.numerator:
                narrow_range_extremes[kind] = position
            else:
                wide_range_extremes.append((position, kind))
                if scaled_range >= high * self.numerator:
                    break
        return (
            sorted((position, kind) for kind, position in narrow_range_extremes.items())
            + wide_range_extremes
        )


def _sort_by_time(times: np.ndarray, prices: np.ndarray) -> list[Bar]:
    order = np.argsort(times)
    return list(zip(times[order].tolist(), prices[order].tolist(), strict=True))
