"""Column-level helpers shared by the reports: clock, seasons, exact rounding, top-k."""

from shelfwise.functions.calendar import (
    SEASON_BY_MONTH,
    SEASONS,
    SNAPSHOT_AS_OF,
    Clock,
    next_month_target,
    season_col,
    to_instant,
    upcoming_season,
    utc_date,
)
from shelfwise.functions.exact import dec_lit, money, price_dec, round_ratio
from shelfwise.functions.frames import bounded, rule_list, top_k

__all__ = [
    "SEASON_BY_MONTH",
    "SEASONS",
    "SNAPSHOT_AS_OF",
    "Clock",
    "bounded",
    "dec_lit",
    "money",
    "next_month_target",
    "price_dec",
    "round_ratio",
    "rule_list",
    "season_col",
    "to_instant",
    "top_k",
    "upcoming_season",
    "utc_date",
]
