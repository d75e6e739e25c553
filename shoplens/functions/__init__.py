"""Column helpers and percentile methods used by the operators."""

from shoplens.functions.columns import (
    OTHERS,
    any_true,
    day_diff,
    int_div,
    is_missing,
    is_sentinel,
    mean_of,
    month_name,
    pct_of,
    ratio,
    repaired,
    utc_date,
    year_month,
)
from shoplens.functions.percentiles import approx_percentiles, exact_percentiles

__all__ = [
    "OTHERS", "any_true", "approx_percentiles", "day_diff", "exact_percentiles", "int_div",
    "is_missing", "is_sentinel", "mean_of", "month_name", "pct_of", "ratio", "repaired",
    "utc_date", "year_month",
]
