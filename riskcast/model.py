"""The delivery-risk model: bands, ramps, weights and labels in one frozen object.

Every threshold that decides a label or a score lives here, so that a model
change is a new ``RiskModel`` value rather than an edit scattered through the
column expressions. The defaults are the production model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Severity (0-100) of each WMO weather code the model knows; any other code,
# or a missing one, scores UNKNOWN_CODE_SEVERITY.
WEATHER_CODE_SEVERITY: dict[int, float] = {
    0: 0, 1: 5, 2: 10, 3: 15,
    45: 50, 48: 55,
    51: 30, 53: 35, 55: 40, 56: 45, 57: 50,
    61: 40, 63: 55, 65: 70, 66: 60, 67: 75,
    71: 30, 73: 40, 75: 50, 77: 35,
    80: 45, 81: 55, 82: 70,
    85: 45, 86: 60,
    95: 85, 96: 95, 99: 100,
}
UNKNOWN_CODE_SEVERITY = 10.0

# Risk levels from least to most severe, and the score ceiling of each band
# (a missing score, or one above the last ceiling, is the most severe level).
RISK_LEVELS = ("Faible", "Modere", "Eleve", "Critique")
RISK_LEVEL_CEILINGS = (25.0, 50.0, 75.0)
AT_RISK_LEVELS = ("Eleve", "Critique")


@dataclass(frozen=True)
class Ramp:
    """Linear ramp from 0 at ``low`` to 100 at ``high``, clamped outside."""

    low: float
    high: float


@dataclass(frozen=True)
class RiskModel:
    """Thresholds, weights and labels of the risk score and the four bands.

    Bands are ``(threshold, label)`` pairs tried in order; the first whose
    threshold the value reaches wins, and ``*_default`` is the label of every
    other value, a missing one included.
    """

    # Temperature bands on the daily maximum, degrees Celsius.
    temperature_bands: tuple = ((45.0, "Extreme"), (33.0, "Chaude"), (20.0, "Moderee"))
    temperature_default: str = "Fraiche"
    # Precipitation bands on the daily sum, mm; the last band is strict (> 0).
    precipitation_bands: tuple = ((35.0, "Forte"), (15.0, "Moderee"))
    precipitation_any_rain_label: str = "Faible"
    precipitation_default: str = "Aucune"
    # Wind bands on the daily maximum gust, km/h.
    wind_bands: tuple = ((90.0, "Danger"), (30.0, "Fort"))
    wind_default: str = "Normal"
    # Weather-code families: explicit code lists and inclusive ranges.
    weather_families: tuple = (
        ("Ciel degage", (0,), ()),
        ("Nuageux", (), ((1, 3),)),
        ("Brouillard", (45, 48), ()),
        ("Pluie/Bruine", (), ((51, 67),)),
        ("Neige", (), ((71, 86),)),
        ("Orage", (95, 96, 99), ()),
    )
    weather_default: str = "Inconnu"

    # Sub-score ramps.
    temperature_ramp: Ramp = Ramp(33.0, 45.0)
    precipitation_ramp: Ramp = Ramp(0.0, 35.0)
    wind_ramp: Ramp = Ramp(30.0, 80.0)
    code_severity: dict = field(default_factory=lambda: dict(WEATHER_CODE_SEVERITY))
    unknown_code_severity: float = UNKNOWN_CODE_SEVERITY

    # Blend: weighted mean of (wind, rain, heat, code), pulled towards the peak.
    wind_weight: float = 0.35
    precipitation_weight: float = 0.35
    temperature_weight: float = 0.15
    code_weight: float = 0.15
    peak_weight: float = 0.6
    mean_weight: float = 0.4
    score_cap: float = 100.0

    risk_levels: tuple = RISK_LEVELS
    risk_level_ceilings: tuple = RISK_LEVEL_CEILINGS
    at_risk_levels: tuple = AT_RISK_LEVELS

    def __hash__(self) -> int:
        return hash((self.temperature_bands, self.precipitation_bands, self.wind_bands,
                     tuple(sorted(self.code_severity.items()))))


DEFAULT_MODEL = RiskModel()
