"""Selection of cities from the catalog, and catalog quality views."""

from __future__ import annotations

from riskcast.operators import cities as ops
from tests.builders import catalog, catalog_row


def test_threshold_is_strict_and_missing_population_drops(spark):
    cat = catalog(spark, [catalog_row(1, "A", 80000.0, 1), catalog_row(2, "B", 80001.0, 2),
                          catalog_row(3, "C", None, 3)])
    assert [r.city_ascii for r in ops.select_cities(cat).collect()] == ["B"]


def test_first_line_of_a_name_decides(spark):
    cat = catalog(spark, [catalog_row(1, "A", 50000.0, 1), catalog_row(2, "A", 200000.0, 2),
                          catalog_row(3, "B", 90000.0, 3), catalog_row(4, "B", 10.0, 4)])
    got = {r.city_ascii: r.id for r in ops.select_cities(cat).collect()}
    assert got == {"B": 3}


def test_country_is_matched_exactly(spark):
    rows = [catalog_row(i, f"N{i}", 100000.0, i, country=c)
            for i, c in enumerate(["Morocco", "morocco", " Morocco", "Morocco ", "MOROCCO",
                                   "Maroc"])]
    assert [r.id for r in ops.select_cities(catalog(spark, rows)).collect()] == [0]


def test_empty_catalog_gives_no_rows(spark):
    assert ops.select_cities(catalog(spark, [])).count() == 0


def test_duplicate_rows_list_every_copy(spark):
    rows = [catalog_row(1, "A", None, 1), catalog_row(2, "A", None, 1),
            catalog_row(3, "A", None, 1), catalog_row(4, "A", 5.0, 1),
            catalog_row(5, "B", 1.0, 2, country="Spain"), catalog_row(6, "B", 1.0, 2,
                                                                      country="Spain")]
    got = sorted((r.line_no, r.n_copies) for r in
                 ops.catalog_duplicate_rows(catalog(spark, rows)).collect())
    assert got == [(1, 3), (2, 3), (3, 3)]


def test_hidden_namesakes(spark):
    rows = [catalog_row(1, "A", 50000.0, 10), catalog_row(2, "A", 300000.0, 11),
            catalog_row(3, "A", 300000.0, 12), catalog_row(4, "B", None, 13),
            catalog_row(5, "B", 90000.0, 14), catalog_row(6, "C", 90000.0, 15),
            catalog_row(7, "C", 500000.0, 16)]
    got = {r.city_ascii: (r.first_line_no, r.best_line_no, r.best_id)
           for r in ops.hidden_namesakes(catalog(spark, rows)).collect()}
    assert got == {"A": (1, 2, 11), "B": (4, 5, 14)}


def test_selection_matches_on_odd_rows(spark, odd_dir):
    from riskcast.plans import jobs

    rows = jobs.select_cities(spark, odd_dir).collect()
    names = [r.city_ascii for r in rows]
    assert len(names) == len(set(names))
    assert all(r.population > 80000 and r.country == "Morocco" for r in rows)
