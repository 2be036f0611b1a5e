"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is an independent formulation of one query over the
tables registered as views under their own names. Shared relations
(selected cities, kept archive versions, flattened rows, silver, gold, and the
scoring of a relation) are fragments in ``_<name>.sql`` files; a query lists
the ones it reads in a first line ``-- uses: a, b`` and ``reference_sql``
prepends them as common table expressions. Parameters such as the run day
are ``{as_of}``-style placeholders.
"""

from __future__ import annotations

from importlib import resources

from riskcast.plans import defaults

_HERE = resources.files(__name__)

# Fragment dependencies, so a query only names what it reads directly.
_FRAGMENT_NEEDS = {
    "selected_cities": [],
    "kept_versions": [],
    "classified_versions": ["kept_versions"],
    "bronze_rows": ["classified_versions"],
    "scored_bronze": ["bronze_rows"],
    "newest_rows": ["bronze_rows"],
    "silver_rows": ["newest_rows", "selected_cities"],
    "gold_rows": ["silver_rows"],
    "cities_after": ["selected_cities"],
    "serving_rows": [],
    "selection_rows": ["serving_rows"],
    "all_versions": [],
    "all_classified": ["all_versions"],
    "all_bronze_rows": ["all_classified"],
    "scored_all_rows": ["all_bronze_rows"],
    "scored_newest": ["newest_rows"],
    "scored_store": ["store_measures"],
    "store_measures": [],
    "newest_reports": [],
    "scored_reports": ["newest_reports"],
    "store_rescored": ["scored_store"],
    "daily_batch": ["gold_rows", "cities_after"],
    "daily_forecasts": ["daily_batch"],
}

# Fragments that are the scoring template applied to another relation.
_SCORED = {"scored_bronze": "bronze_rows", "gold_rows": "silver_rows",
           "scored_all_rows": "all_bronze_rows", "scored_newest": "newest_rows",
           "scored_store": "store_measures", "scored_reports": "newest_reports"}


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def _params() -> dict:
    levels = ", ".join(f"'{x}'" for x in defaults.VIEW_LEVELS)
    return {
        "as_of": defaults.AS_OF.isoformat(),
        "run_ts": defaults.RUN_TS.isoformat(sep=" "),
        "run_ts_replay": defaults.RUN_TS_REPLAY.isoformat(sep=" "),
        "outlook_from": defaults.OUTLOOK_FROM.isoformat(),
        "run_time": defaults.RUN_TIME_OF_DAY.isoformat(),
        "country": defaults.COUNTRY,
        "min_population": defaults.MIN_POPULATION,
        "view_date_from": defaults.VIEW_DATE_FROM.isoformat(),
        "view_date_to": defaults.VIEW_DATE_TO.isoformat(),
        "view_levels": levels,
    }


def _fragment(name: str) -> str:
    if name in _SCORED:
        body = _text("_scoring").replace("{source}", _SCORED[name])
        if name == "gold_rows":
            body = _text("_gold_rows").replace("{scored}", f"({body})")
        return body
    return _text(f"_{name}")


def _order(names: list[str]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        for dep in _FRAGMENT_NEEDS[n]:
            visit(dep)
        if n not in seen:
            seen.append(n)

    for n in names:
        visit(n)
    return seen


def reference_sql(query: str) -> str:
    """The full reference SQL of a query, fragments and parameters included."""
    text = _text(query)
    first, _, rest = text.partition("\n")
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
        text = rest
    ctes = [f"{n} AS (\n{_fragment(n).strip()}\n)" for n in _order(uses)]
    body = text.strip()
    if ctes:
        if body[:4].upper() == "WITH":
            body = "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
        else:
            body = "WITH " + ",\n".join(ctes) + "\n" + body
    for key, value in _params().items():
        body = body.replace("{" + key + "}", str(value))
    return body


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in _HERE.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
