"""Pairwise return correlations between indices on the same exchange.

A self-join on date would produce a row for every pair of symbols on every day. Instead, each exchange's
symbols are hash-partitioned into tiles, and each task compares two tiles as small matrices. A larger
exchange increases the number of tasks rather than their size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    pmod,
    unix_micros,
)

from barwright.functions.clock import Instant, is_within_lookback
from barwright.functions.columns import explode_part_indices
from barwright.operators.components import component_roots
from barwright.operators.joins import lookup_join
from barwright.operators.returns import compute_close_to_close_returns
from barwright.operators.selection import select_series
from barwright.session import checkpoint

_PAIR_COLUMNS = [
    "symbol_a",
    "symbol_b",
    "exchange",
    "shared_days",
    "correlation",
    "beta",
]
_PAIR_SCHEMA = "symbol_a string, symbol_b string, exchange string, shared_days bigint, correlation double, beta double"


def return_correlations(
    bars: DataFrame,
    instruments: DataFrame,
    days: float = 730,
    as_of: Instant | None = None,
    min_shared: int = 60,
    tile_symbols: int = 128,
) -> DataFrame:
    """Compute daily return correlation and beta for each pair of indices on an exchange, over their shared days.

    ``beta`` regresses ``symbol_b`` on ``symbol_a``, the symbol that sorts first. Both metrics are null if either
    symbol's returns are constant on the shared days.
    """

    def correlate(tile_pair: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            _compute_pair_statistics(tile_pair, min_shared), columns=_PAIR_COLUMNS
        )

    return _apply_to_tile_pairs(
        bars.where(is_within_lookback(days, as_of)),
        instruments,
        tile_symbols,
        correlate,
        _PAIR_SCHEMA,
    )


def correlation_groups(
    bars: DataFrame,
    instruments: DataFrame,
    days: float = 730,
    as_of: Instant | None = None,
    min_shared: int = 60,
    min_correlation: float = 0.8,
    tile_symbols: int = 128,
) -> DataFrame:
    """Group indices into connected components, treating pairs with highly correlated returns as edges.

    Each index is returned with its group's smallest symbol, the group size and its own degree (``links``).
    The full edge list is never shuffled: each task emits one row per symbol with the root of its local
    component, and those rows are then merged into global components.
    """

    def find_local_components(tile_pair: pd.DataFrame) -> pd.DataFrame:
        pairs = pd.DataFrame(
            _compute_pair_statistics(tile_pair, min_shared), columns=_PAIR_COLUMNS
        )
        return _find_connected_components(
            pairs[pairs["correlation"] >= min_correlation]
        )

    recent = bars.where(is_within_lookback(days, as_of))
    schema = "symbol string, reaches string, links bigint"
    local_roots = checkpoint(
        _apply_to_tile_pairs(
            recent, instruments, tile_symbols, find_local_components, schema
        )
    )
    roots = component_roots(local_roots.select("symbol", "reaches")).withColumnRenamed(
        "node", "symbol"
    )
    group_sizes = roots.groupBy(col("root").alias("group_symbol")).agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        instruments.where(col("kind") == "index")
        .select("symbol")
        .join(roots, "symbol", "left")
        .join(
            local_roots.groupBy("symbol").agg(F.sum("links").alias("links")),
            "symbol",
            "left",
        )
        .withColumn("group_symbol", coalesce("root", "symbol"))
    )
    return (
        lookup_join(members, group_sizes, "group_symbol", "left")
        .fillna({"group_size": 1, "links": 0})
        .select("symbol", "group_symbol", "group_size", "links")
    )


def _apply_to_tile_pairs(
    bars: DataFrame,
    instruments: DataFrame,
    tile_symbols: int,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the daily returns of each pair of tiles on an exchange, including self-pairs."""
    indices = instruments.where(
        (col("kind") == "index") & col("exchange").isNotNull()
    ).select("symbol", "exchange")
    tile_counts = indices.groupBy("exchange").agg(
        ceil(count("*") / tile_symbols).cast("int").alias("tiles")
    )
    tiled = lookup_join(indices, tile_counts, "exchange").withColumn(
        "tile", pmod(F.hash("symbol"), col("tiles"))
    )
    returns = compute_close_to_close_returns(select_series(bars, timeframes="1D"))
    return (
        lookup_join(returns, tiled, "symbol")
        .withColumn("partner", explode_part_indices("tiles"))
        .select(
            "exchange",
            least("tile", "partner").alias("low_tile"),
            greatest("tile", "partner").alias("high_tile"),
            "tile",
            "symbol",
            unix_micros("ts").alias("day"),
            "return_pct",
        )
        .groupBy("exchange", "low_tile", "high_tile")
        .applyInPandas(func, schema)
    )


def _compute_pair_statistics(
    tile_pair: pd.DataFrame, min_shared: int
) -> Iterator[tuple]:
    """Yield the :func:`return_correlations` rows for the symbol pairs assigned to one tile pair."""
    exchange, low_tile, high_tile = tile_pair.iloc[0][
        ["exchange", "low_tile", "high_tile"]
    ]
    pivoted = tile_pair.pivot(
        index=["symbol", "tile"], columns="day", values="return_pct"
    ).sort_index()
    symbols, tiles = (
        pivoted.index.get_level_values(level).to_numpy() for level in ("symbol", "tile")
    )
    returns = pivoted.to_numpy()
    has_return = ~np.isnan(returns)

    for i, symbol in enumerate(symbols):
        is_candidate = (np.arange(len(symbols)) > i) & (
            (tiles != tiles[i]) | (low_tile == high_tile)
        )
        peers = np.flatnonzero(
            is_candidate
            & ((has_return & has_return[i]).sum(axis=1) >= max(min_shared, 1))
        )
        overlap = has_return[peers] & has_return[i]
        x = _centre_rows(np.broadcast_to(returns[i], overlap.shape), overlap)
        y = _centre_rows(returns[peers], overlap)
        xy = (x * y).sum(axis=1)
        xx = (x * x).sum(axis=1)
        yy = (y * y).sum(axis=1)
        xx = np.where((xx > 0) & (yy > 0), xx, np.nan)
        correlations = np.clip(xy / np.sqrt(xx * yy), -1, 1)
        for peer_symbol, *metrics in zip(
            symbols[peers], overlap.sum(axis=1), correlations, xy / xx, strict=True
        ):
            yield symbol, peer_symbol, exchange, *metrics


def _find_connected_components(links: pd.DataFrame) -> pd.DataFrame:
    """Return the component root (smallest reachable symbol) and degree of each symbol in ``links``."""
    symbols, endpoints = np.unique(
        links[["symbol_a", "symbol_b"]].to_numpy(), return_inverse=True
    )
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(symbols))
    while (roots[endpoints[:, 0]] != roots[endpoints[:, 1]]).any():
        np.minimum.at(roots, endpoints, roots[endpoints].min(axis=1, keepdims=True))
        roots = roots[roots]
    degrees = np.bincount(endpoints.ravel(), minlength=len(symbols))
    return pd.DataFrame(
        {"symbol": symbols, "reaches": symbols[roots], "links": degrees}
    )


def _centre_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-centre each row where ``mask`` is true and zero the rest. Constant rows become exactly zero."""
    shifted = values - values.min(axis=1, where=mask, initial=np.inf, keepdims=True)
    return np.where(
        mask, shifted - shifted.mean(axis=1, where=mask, keepdims=True), 0.0
    )
