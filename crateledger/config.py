"""Business thresholds and run parameters, held in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class WarehouseConfig:
    """Parameters every layer reads.

    The calendar bounds the date dimension; facts dated outside it keep a
    computed date key but drop out of monthly rollups, as inner joins to the
    calendar would drop them.
    """

    calendar_start: dt.date = dt.date(2020, 1, 1)
    calendar_end: dt.date = dt.date(2030, 12, 31)
    # Fiscal years start in this month and are named for the year they end.
    fiscal_start_month: int = 10
    # A truck holds 24 pallets; a load is Full from 22 and Partial from 18.
    truck_pallets: int = 24
    full_pallets: int = 22
    partial_pallets: int = 18
    # Impact bands for exceptions (lower bounds, inclusive).
    variance_bands: tuple = ((-100, "Low"), (-1000, "Medium"), (-10000, "High"))
    freight_bands: tuple = ((-100, "Low"), (-500, "Medium"), (-2000, "High"))
    # Freight performance tiers: (margin_pct, utilization_rate) thresholds.
    strong_margin: float = 0.15
    strong_utilization: float = 0.80
    adequate_margin: float = 0.05
    adequate_utilization: float = 0.65
    # Groups of copies larger than this are ranked by many tasks, so one hot key
    # cannot pin one executor.
    hot_group_rows: int = 2_000_000
    # Opt-in corrections of source quirks; the defaults reproduce the
    # established warehouse behaviour.
    # Remove inner spaces from customer statuses, so OPEN MARKET maps.
    status_without_spaces: bool = False
    # Count "recent months" by month index, so a January anchor covers three.
    recent_by_month_index: bool = False
    # Keep the sign of credits written as -5 or (120.00) in money text.
    keep_credit_sign: bool = False
    # Reconcile staged loads against the fact with the fact's own rule,
    # leaving out loads whose charge is suspect.
    reconcile_loads_like_fact: bool = False
    # Range partitions used for ranks and dense keys; None leaves their number
    # to adaptive execution.
    range_partitions: int | None = None

    @property
    def calendar_days(self) -> int:
        return (self.calendar_end - self.calendar_start).days + 1
