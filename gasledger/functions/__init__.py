"""Reusable Column expressions."""

from gasledger.functions.columns import (
    TIER_BANDS,
    TIER_FLOOR,
    date_lit,
    day_grid,
    day_of,
    fiscal_year,
    fiscal_year_end,
    fiscal_year_start,
    month_grid,
    month_start,
    nz,
    ratio,
    round_half_away,
    tier_of,
)

__all__ = ["TIER_BANDS", "TIER_FLOOR", "date_lit", "day_grid", "day_of", "fiscal_year",
           "fiscal_year_end", "fiscal_year_start", "month_grid", "month_start", "nz", "ratio",
           "round_half_away", "tier_of"]
