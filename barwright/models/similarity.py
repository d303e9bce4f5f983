"""The stretches of other symbols' history that look most like each labelled setup.

Comparing every label with every stretch would be quadratic. Instead all shapes are sorted along a Z-order
curve through their leading cosine coefficients (Faloutsos et al. 1994), which puts similar shapes close
together, and the sorted order is cut into tiles of equal size. A label is compared with the tile that it
falls in and with those that slightly disturbed copies of it fall in (Panigrahy 2006). Its cost is thus the
same however long or lopsided history is. The search is approximate; the distances are true. Where tiles are cut
depends only on the data, so no setting or partitioning changes a match.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_get,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    shiftleft,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from barwright.models.shapes import SHAPE_BARS, labelled_ends, price_shapes, shapes_at
from barwright.operators.joins import lookup_join
from barwright.operators.ranking import top_n_per_group
from barwright.operators.setups import PATTERNS
from barwright.schemas import BAR_KEY, SERIES_KEY
from barwright.session import SHUFFLE_PARTITIONS, checkpoint, checkpoint_and_measure

_POSITION_BITS = 48
_HASH_BITS = 64
_BITS_PER_COEFFICIENT = 8
# The k-th cosine coefficient of a standardised random walk mostly lies within this, divided by k.
_COEFFICIENT_BOUND = 5.5
# How far a probe strays from its shape in each coefficient: about as far as near neighbours do.
_PROBE_NOISE = 0.3
# The curve is dealt to tasks in sections of about this many tiles, or longer ones if there would be too many.
_TILES_PER_SECTION = 16
_MAX_SECTIONS = 100_000
_MATCH_SCHEMA = "symbol string, timeframe string, ts bigint, match_symbol string, match_ts bigint, distance double"


def similar_setups(
    labels: DataFrame,
    bars: DataFrame,
    count: int = 5,
    tile_size: int = 1024,
    probes: int = 16,
) -> DataFrame:
    """For each label of a W or M, the ``count`` nearest shapes of its timeframe in other symbols.

    Each label meets up to ``probes`` tiles of ``tile_size`` shapes; more of either finds closer matches. A
    history of less than two tiles is searched exhaustively. A label whose tiles held too few shapes of other
    symbols is searched for again in halves of all symbols that lack its own, until its list is as long as it can be.
    """
    positioned = price_shapes(bars).withColumn(
        "position", _curve_positions("shape", probes=1)[0]
    )
    shapes, history = checkpoint_and_measure(positioned, rows=F.count("*"))
    ends = labelled_ends(labels, PATTERNS)
    wanted, asked = checkpoint_and_measure(
        shapes_at(shapes, ends.select(*BAR_KEY).distinct()), rows=F.count("*")
    )

    def search(asking: DataFrame, their_half: Column, half: Column) -> DataFrame:
        probing = asking.withColumn(
            "position", explode(_curve_positions("shape", probes))
        )
        return _search_curve(
            _with_curve_position(probing, their_half),
            _with_curve_position(shapes, half),
            history["rows"],
            count,
            tile_size,
        )

    candidates = search(wanted, lit(0), lit(0))
    matches, found = checkpoint_and_measure(
        _rank_candidates(candidates, count), full=count_if(col("match_rank") == count)
    )
    if found["full"] < asked["rows"]:
        last_places = checkpoint(_with_last_rank(wanted, shapes, count))
        for bit in range(_HASH_BITS):
            short = last_places.join(
                matches, [*BAR_KEY, "match_rank"], "left_anti"
            ).drop("match_rank")
            if short.isEmpty():
                break
            half = bit_get(xxhash64("symbol"), lit(bit)).cast("int")
            matches = checkpoint(
                _rank_candidates(
                    matches.drop("match_rank").unionByName(
                        search(short, 1 - half, half)
                    ),
                    count,
                )
            )
    return lookup_join(ends, matches, BAR_KEY).select(
        "label_id", "match_rank", "match_symbol", "match_ts", "distance"
    )


def _with_last_rank(wanted: DataFrame, shapes: DataFrame, count: int) -> DataFrame:
    """The wanted shapes that can have a match, each with the ``match_rank`` at which its list is complete."""
    per_series = shapes.groupBy(*SERIES_KEY).agg(F.count("*").alias("own"))
    totals = per_series.groupBy("timeframe").agg(F.sum("own").alias("total"))
    last_rank = (
        least(col("total") - col("own"), lit(count)).cast("int").alias("match_rank")
    )
    possible = lookup_join(per_series, totals, "timeframe").select(
        *SERIES_KEY, last_rank
    )
    return lookup_join(wanted, possible.filter("match_rank > 0"), SERIES_KEY)


def _rank_candidates(candidates: DataFrame, count: int) -> DataFrame:
    once = candidates.groupBy(*BAR_KEY, "match_symbol", "match_ts").agg(
        F.min("distance").alias("distance")
    )
    return top_n_per_group(
        once, BAR_KEY, ["distance", "match_symbol", "match_ts"], count, "match_rank"
    )


def _with_curve_position(rows: DataFrame, half: Column) -> DataFrame:
    """Put shapes on the curve of their timeframe and half. A hash in the last bits spreads identical ones out."""
    spare_bits = _HASH_BITS - 1 - _POSITION_BITS
    position = shiftleft("position", spare_bits) + pmod(
        xxhash64("symbol", "ts"), lit(2**spare_bits)
    )
    return rows.withColumns(
        {"curve": xxhash64("timeframe", half), "position": position}
    )


def _search_curve(
    probing: DataFrame, shapes: DataFrame, shape_count: int, count: int, tile_size: int
) -> DataFrame:
    """Each wanted shape's nearest neighbours in every tile that one of its probes falls in."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, section in groupby(
            _split_batches_by_section(batches), key=lambda piece: piece["section"][0]
        ):
            for tile in _split_into_tiles(section, tile_size):
                history = tile.filter(~pc.field("asks"))
                asked = _deduplicate_probes(tile.filter(pc.field("asks")))
                for start in range(0, len(asked), tile_size):
                    yield from _find_nearest_neighbours(
                        asked.slice(start, tile_size), history, count
                    ).to_batches()

    sections = min(shape_count // (tile_size * _TILES_PER_SECTION), _MAX_SECTIONS)
    section = xxhash64(
        "curve",
        _section_number(shapes, shape_count // sections) if sections else lit(0),
    )
    return (
        probing.withColumn("asks", lit(True))
        .unionByName(shapes.withColumn("asks", lit(False)))
        .withColumns({"ts": unix_micros("ts"), "section": section})
        .repartition(
            min(sections + 1, SHUFFLE_PARTITIONS.of(shapes.sparkSession)), "section"
        )
        .sortWithinPartitions("section", "position", "symbol", "ts", "asks")
        .mapInArrow(search, _MATCH_SCHEMA)
        .withColumns({name: timestamp_micros(name) for name in ("ts", "match_ts")})
    )


def _section_number(shapes: DataFrame, length: int) -> Column:
    """Which section of its curve a row lies in. One shape in ``length``, chosen by its hash, begins a new one."""
    starts = defaultdict(list)
    chosen = shapes.filter(pmod(xxhash64(*BAR_KEY), lit(length)) == 0)
    for curve, position in sorted(chosen.select("curve", "position").collect()):
        starts[curve].append(position)

    @arrow_udf("bigint")
    def number(curves: pa.Array, positions: pa.Array) -> pa.Array:
        numbers = np.zeros(len(curves), np.int64)
        for curve, begins in starts.items():
            on_it = curves.to_numpy() == curve
            numbers[on_it] = np.searchsorted(
                begins, positions.to_numpy()[on_it], side="right"
            )
        return pa.array(numbers)

    return number("curve", "position")


def _split_batches_by_section(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sections = batch["section"].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(sections[1:] != sections[:-1]) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _curve_positions(shape: str, probes: int) -> Column:
    """Where on the curve a shape lies, followed by the places of its disturbed copies."""

    @arrow_udf("array<bigint>")
    def positions(shapes: pa.Array) -> pa.Array:
        waves = np.arange(1, SHAPE_BARS)
        cosines = np.cos(
            np.pi * np.outer(np.arange(SHAPE_BARS) + 0.5, waves) / SHAPE_BARS
        )
        noise = np.random.default_rng(0).normal(0, _PROBE_NOISE, (probes, len(waves)))
        noise[0] = 0
        coefficients = (_to_matrix(shapes) @ cosines * math.sqrt(2 / SHAPE_BARS))[
            :, None
        ] + noise
        shares = 0.5 + 0.5 * np.tanh(coefficients * waves / _COEFFICIENT_BOUND)
        return pa.ListArray.from_arrays(
            np.arange(len(shapes) + 1) * probes, _z_order(shares).ravel()
        )

    return positions(shape)


def _z_order(shares: np.ndarray) -> np.ndarray:
    """Interleave the binary digits of coordinates from 0 to 1, those that span the longest distance first."""
    steps = (shares * (2**_BITS_PER_COEFFICIENT - 1)).astype(np.int64)
    digits = [
        (level, axis)
        for level in range(_BITS_PER_COEFFICIENT)
        for axis in range(shares.shape[-1])
    ]
    position = np.zeros(shares.shape[:-1], np.int64)
    for level, axis in sorted(digits, key=lambda digit: (digit[1] + 1) * 2 ** digit[0])[
        :_POSITION_BITS
    ]:
        position = (
            position << 1
            | (steps[..., axis] >> (_BITS_PER_COEFFICIENT - 1 - level)) & 1
        )
    return position


def _split_into_tiles(
    batches: Iterator[pa.RecordBatch], tile_size: int
) -> Iterator[pa.Table]:
    """Cut sorted rows into tiles of ``tile_size`` history shapes. The last tile takes the remainder as well."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        history = np.flatnonzero(~rows["asks"].to_numpy())
        cuts = [0, *history[tile_size::tile_size][:-1]]
        for start, end in pairwise(cuts):
            yield rows.slice(start, end - start)
        pending = rows.slice(cuts[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _deduplicate_probes(probes: pa.Table) -> pa.Table:
    numbered = probes.select(BAR_KEY).append_column(
        "row", pa.array(np.arange(len(probes)))
    )
    return probes.take(
        numbered.group_by(list(BAR_KEY), use_threads=False).aggregate([("row", "min")])[
            "row_min"
        ]
    )


def _find_nearest_neighbours(
    asked: pa.Table, history: pa.Table, count: int
) -> pa.Table:
    """Each asked shape's ``count`` nearest shapes of the same timeframe and another symbol in ``history``."""
    history = history.sort_by([("symbol", "ascending"), ("ts", "ascending")])
    left = _to_matrix(asked["shape"])
    right = _to_matrix(history["shape"])

    # All shapes have the same length, so the largest dot product is the smallest distance.
    eligible = _equality_matrix(
        asked["timeframe"], history["timeframe"]
    ) & ~_equality_matrix(asked["symbol"], history["symbol"])
    closeness = np.where(eligible, left @ right.T, -np.inf)
    pairs = [np.empty((2, 0), int)]
    for _ in range(min(count, len(right))):
        best = closeness.argmax(axis=1)
        matched = np.flatnonzero(closeness[np.arange(len(left)), best] > -np.inf)
        closeness[matched, best[matched]] = -np.inf
        pairs.append(np.stack([matched, best[matched]]))
    rows, columns = np.concatenate(pairs, axis=1)
    return (
        asked.select(BAR_KEY)
        .take(rows)
        .append_column("match_symbol", history["symbol"].take(columns))
        .append_column("match_ts", history["ts"].take(columns))
        .append_column(
            "distance", pa.array(np.linalg.norm(left[rows] - right[columns], axis=1))
        )
    )


def _to_matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(shapes)).reshape(-1, SHAPE_BARS)


def _equality_matrix(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """The matrix that says which texts of one column equal which of another."""
    known = pc.unique(left)
    return (
        pc.index_in(left, known).to_numpy()[:, None]
        == pc.index_in(right, known).fill_null(-1).to_numpy()
    )
