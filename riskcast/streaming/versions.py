"""Every usable version in a batch of archive rows, flattened and scored.

Unlike the daily job, which keeps only the latest version of each file, a
stream counts every version it sees: each one is checked, and each valid one
contributes its forecast rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.operators.gold import with_risk
from riskcast.operators.snapshots import flatten_daily, named_snapshots, parse_bodies


def checked_versions(batch: DataFrame) -> DataFrame:
    """Distinct (file name, arrival time) versions of a batch, parsed and classified."""
    named = named_snapshots(batch)
    versions = named.groupBy("file_name", "city_id", "snapshot_date", "fetched_at").agg(
        F.first("body").alias("body"))
    return parse_bodies(versions)


def scored_rows(checked: DataFrame) -> DataFrame:
    """Forecast rows of the valid versions with risk score and level."""
    return with_risk(flatten_daily(checked))
