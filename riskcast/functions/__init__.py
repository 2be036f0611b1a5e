"""Column expressions: bands, scores, rounding, calendar and geometry.

Everything here builds native ``Column`` expressions, so scoring stays inside
whole-stage code generation and never evaluates Python per row.
"""

from riskcast.functions.bands import (
    precipitation_category,
    temperature_category,
    weather_category,
    wind_category,
)
from riskcast.functions.calendar import day_of_week, days_ahead, is_weekend
from riskcast.functions.rounding import (
    format_one_decimal,
    mean_of_tenths,
    round_half_even_binary,
    rounded_mean_of_tenths,
    tenths,
)
from riskcast.functions.scoring import (
    at_risk,
    code_severity,
    linear_score,
    risk_level,
    risk_score,
    risk_score_raw,
    with_risk_columns,
    sub_scores,
)

__all__ = [
    "at_risk",
    "code_severity",
    "day_of_week",
    "days_ahead",
    "format_one_decimal",
    "is_weekend",
    "linear_score",
    "mean_of_tenths",
    "precipitation_category",
    "risk_level",
    "risk_score",
    "risk_score_raw",
    "round_half_even_binary",
    "rounded_mean_of_tenths",
    "sub_scores",
    "with_risk_columns",
    "temperature_category",
    "tenths",
    "weather_category",
    "wind_category",
]
