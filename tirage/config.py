"""Business parameters of the two job families, with their standing defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ForecastParams:
    """Parameters of a replenishment forecast run.

    ``as_of`` fixes the clock, ``shift`` moves the sales period back by whole
    months. The factors are the standing business rules: sales of a sold-out
    issue are raised by ``sellout_factor``; order quantities assume that
    ``sell_through`` of the copies sell; the priority score weighs units and
    revenue by ``weights``.
    """

    as_of: dt.date = dt.date(2025, 6, 10)
    shift: int = 0
    legacy_year: bool = False
    sellout_factor: str = "1.2"
    sell_through: float = 0.7
    weights: tuple[float, float] = (0.3, 0.7)
    # Thresholds of the rounding rule: one copy is ordered for raw quantities
    # strictly between ``one_copy_low`` and 1, and, for cells without own
    # history, strictly above ``fallback_low`` up to ``one_copy_low``.
    one_copy_low: float = 0.4
    fallback_low: float = 0.15
    # Target number of grid cells produced by one task when a region's
    # outlets are paired with its titles (see pair_outlets_titles).
    grid_cells_per_task: int = 2_000_000


# Invoice types that count as receipts of goods for the norms.
RECEIPT_TYPES = (1, 2, 3, 5, 6, 9, 10, 16, 100)
# Catalogue titles (the printed catalogue and the mini catalogue), never counted as goods.
CATALOGUE_TITLES = (706, 59563)
# Channel types whose dispatches are collected by the recipient.
SELF_PICKUP_CHANNEL_TYPES = (6, 10, 15)
# Channel type of air mail; it unloads at the route's air node.
AIR_CHANNEL_TYPE = 1


@dataclass(frozen=True)
class NormsParams:
    """Parameters of a dispatch workload report.

    Dispatches count when ``sent_at`` lies in the closed range ``[beg, end]``;
    receipts are looked back ``lookback_days`` before ``beg`` and exclude
    ``end``, as do weight checks. ``as_of`` stands for the expiry of open sort
    links. An item is a large print run from ``limit`` copies received and a
    flyer up to ``min_weight`` grams.
    """

    beg: dt.datetime = dt.datetime(2025, 3, 1)
    end: dt.datetime = dt.datetime(2025, 4, 1)
    as_of: dt.datetime = dt.datetime(2026, 1, 1)
    min_weight: float = 50.0
    limit: float = 1000.0
    lookback_days: int = 180
    receipt_types: tuple[int, ...] = RECEIPT_TYPES
    excluded_titles: tuple[int, ...] = CATALOGUE_TITLES
    self_pickup_types: tuple[int, ...] = SELF_PICKUP_CHANNEL_TYPES
    # Collapse join fan-out: one checked qty per (sack, issue), one item row
    # per (retail, item) and distinct form links.
    dedupe: bool = False
