"""The dashboard's data: one cached serving view, any number of selections.

The view is joined once and cached, since every widget change re-derives the
five datasets from it; ``release`` drops the cache after the session (or
after a new load of the store).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskcast.operators import dashboard as ops
from riskcast.operators import reports
from riskcast.sources import tables


@dataclass
class Selection:
    rows: DataFrame

    def is_empty(self) -> bool:
        """True when nothing matches; the figures are not derived then."""
        return self.rows.isEmpty()

    def kpis(self) -> DataFrame:
        return ops.dashboard_kpis(self.rows)

    def risk_map(self) -> DataFrame:
        return ops.city_risk_map(self.rows)

    def top_temperatures(self) -> DataFrame:
        return ops.top_temperatures(self.rows)

    def rain_events(self) -> DataFrame:
        return ops.rain_events(self.rows)

    def heatmap(self) -> DataFrame:
        return ops.risk_heatmap(self.rows)

    def heatmap_row_order(self) -> DataFrame:
        return ops.heatmap_row_order(self.heatmap())


class DashboardData:
    """Cached serving view of a store, and selections of it."""

    def __init__(self, forecasts: DataFrame, cities: DataFrame):
        self.view = reports.serving_view(forecasts, cities).cache()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "DashboardData":
        return cls(tables.forecasts(spark, folder), tables.cities(spark, folder))

    def domain(self) -> DataFrame:
        return ops.filter_domain(self.view)

    def select(self, cities: Sequence[str] | None = None, date_from: dt.date | None = None,
               date_to: dt.date | None = None,
               levels: Sequence[str] | None = None) -> Selection:
        return Selection(ops.filter_view(self.view, cities, date_from, date_to, levels))

    def release(self) -> None:
        self.view.unpersist()
