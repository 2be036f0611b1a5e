"""City selection from the world catalog, and catalog quality views.

Selection keeps the target country's lines (exact text match), then the first
catalog line of each name, then populations strictly above the threshold, in
that order: a small or unknown first namesake hides a large later one.

"First line per name" is an aggregation (``min_by`` on ``line_no``) rather than
a ranking window, so a name repeated on a huge number of lines is reduced
map-side before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SELECTED_COLUMNS = ("city_ascii", "lat", "lng", "country", "admin_name", "population", "id",
                    "line_no")
DEDUP_COLUMNS = ("city_ascii", "lat", "lng", "country", "admin_name", "population", "id")
DROPPED_COLUMNS = ("city", "iso2", "iso3", "capital")

DEFAULT_COUNTRY = "Morocco"
DEFAULT_MIN_POPULATION = 80000


def country_lines(catalog: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Catalog lines of one country, compared exactly (case and blanks matter),
    without the columns the jobs never use."""
    kept = [c for c in catalog.columns if c not in DROPPED_COLUMNS]
    return catalog.where(F.col("country") == F.lit(country)).select(*kept)


def first_line_per_name(lines: DataFrame) -> DataFrame:
    """The line with the smallest ``line_no`` of each ``city_ascii``."""
    other = [c for c in SELECTED_COLUMNS if c != "city_ascii"]
    first = lines.groupBy("city_ascii").agg(
        F.min_by(F.struct(*other), "line_no").alias("first"))
    return first.select("city_ascii", *[F.col(f"first.{c}").alias(c) for c in other])


def select_cities(catalog: DataFrame, country: str = DEFAULT_COUNTRY,
                  min_population: float = DEFAULT_MIN_POPULATION) -> DataFrame:
    """Target-country cities above a population threshold, one row per name.

    A name whose first line is small or lacks a population yields no row, and
    repeated lines count once.
    """
    first = first_line_per_name(country_lines(catalog, country))
    return first.where(F.col("population") > F.lit(float(min_population))).select(
        *SELECTED_COLUMNS)


def first_line_per_id(selected: DataFrame) -> DataFrame:
    """Selected cities with each id once: where two names share an id, the earlier line."""
    other = [c for c in selected.columns if c != "id"]
    first = selected.groupBy("id").agg(F.min_by(F.struct(*other), "line_no").alias("first"))
    return first.select(*[F.col(c) if c == "id" else F.col(f"first.{c}").alias(c)
                          for c in selected.columns])


def preview_cities(selected: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` selected cities in catalog order (a top-k, not a full sort)."""
    return selected.orderBy("line_no").limit(n)


def catalog_duplicate_rows(catalog: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Every target-country line that fully repeats another once unused columns
    are dropped (null matching null), with the size of its group.

    Group sizes come from an aggregation with map-side combine; the lines are
    then matched to their group with a null-safe equi-join, which adaptive
    execution splits if one group of copies is very large.
    """
    lines = country_lines(catalog, country).alias("l")
    groups = (lines.groupBy(*DEDUP_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
              .where(F.col("n_copies") >= 2).alias("g"))
    cond = [F.col(f"l.{c}").eqNullSafe(F.col(f"g.{c}")) for c in DEDUP_COLUMNS]
    return lines.join(groups, cond, "inner").select(
        "l.line_no", *[F.col(f"l.{c}") for c in DEDUP_COLUMNS], "g.n_copies")


def hidden_namesakes(catalog: DataFrame, country: str = DEFAULT_COUNTRY,
                     min_population: float = DEFAULT_MIN_POPULATION) -> DataFrame:
    """Names whose first line is small or unknown while a later line is large.

    One aggregation per name: the first line (smallest ``line_no``) and the
    largest line above the threshold (ties: smallest ``line_no``). When the
    first line is not above the threshold, the best line above it is
    necessarily a later one.
    """
    lines = country_lines(catalog, country)
    thr = F.lit(float(min_population))
    big = F.col("population") > thr
    best_order = F.when(big, F.struct(F.col("population"), -F.col("line_no")))
    agg = lines.groupBy("city_ascii").agg(
        F.min_by(F.struct("line_no", "population"), "line_no").alias("first"),
        F.max_by(F.struct("line_no", "population", "id"), best_order).alias("best"),
    )
    hidden = agg.where(
        (F.col("first.population").isNull() | (F.col("first.population") <= thr))
        & F.col("best").isNotNull()
    )
    return hidden.select(
        "city_ascii",
        F.col("first.line_no").alias("first_line_no"),
        F.col("first.population").alias("first_population"),
        F.col("best.line_no").alias("best_line_no"),
        F.col("best.population").alias("best_population"),
        F.col("best.id").alias("best_id"),
    )
