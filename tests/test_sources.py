"""Fetch outcomes with a made-up transport, archive files, and the catalog CSV."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random

import pytest
from pyspark.sql import types as T

from riskcast.operators import snapshots as snap_ops
from riskcast.sources import archive, catalog_csv, fetch
from tests.builders import body, catalog, snapshots


class MadeUpService:
    """Per latitude, a script of outcomes (a status, a body or 'timeout'); each call takes the next one."""

    def __init__(self, scripts):
        self.scripts = {k: list(v) for k, v in scripts.items()}

    def __call__(self, url, params, timeout):
        step = self.scripts[params["latitude"]].pop(0)
        if step == "timeout":
            raise fetch.TransientError("timed out")
        return (200, step) if isinstance(step, str) else (step, body(7) if step == 200 else "")


def _cities(spark, lats):
    return spark.createDataFrame([(k + 1, lat, 0.0) for k, lat in enumerate(lats)], "id long, lat double, lng double")


def _outcomes(job):
    return {r.city_id: (r.status, r.run_no) for r in job.finished().collect()}


def test_fetch_retries_and_skips(spark, tmp_dir):
    scripts = {1.0: ["timeout", "timeout", 200], 2.0: ["timeout"] * 3, 3.0: [500], 4.0: ["{cut off"], 5.0: [200]}
    job = fetch.FetchJob(spark, _cities(spark, list(scripts)), dt.date(2026, 3, 1), f"{tmp_dir}/archive",
                         f"{tmp_dir}/work", fetch.FetchPolicy(partitions=1, pause_s=0.0, backoff_s=(0.01, 0.02)))
    assert job.run(lambda: MadeUpService(scripts)) == 0
    assert _outcomes(job) == {1: ("written", 1), 2: ("skipped", 1), 3: ("skipped", 1), 4: ("skipped", 1),
                              5: ("written", 1)}
    assert sorted(r.file_name for r in archive.read_archive(spark, f"{tmp_dir}/archive").collect()) == [
        "weather_1_2026-03-01.json", "weather_5_2026-03-01.json"]


def test_a_refusal_stops_the_run_and_the_next_takes_the_rest(spark, tmp_dir):
    job = fetch.FetchJob(spark, _cities(spark, [1.0, 2.0, 3.0, 4.0]), dt.date(2026, 3, 1), f"{tmp_dir}/archive",
                         f"{tmp_dir}/work", fetch.FetchPolicy(partitions=1, pause_s=0.0))
    # Latitudes 1 to 4 come in the order of the shuffle; whichever is third is refused, and the last never asked.
    calls = []

    class Refusing:
        def __call__(self, url, params, timeout):
            calls.append(params)
            return (200, body(7)) if len(calls) <= 2 else (429, "")

    assert job.run(Refusing) == 2
    assert sorted(_outcomes(job).values()) == [("written", 1)] * 2
    assert job.run(lambda: MadeUpService({k: [200] for k in (1.0, 2.0, 3.0, 4.0)})) == 0
    assert sorted(_outcomes(job).values()) == [("written", 1)] * 2 + [("written", 2)] * 2
    assert job.run(Refusing) == 0


def test_a_repeated_task_calls_for_no_finished_city_again(tmp_dir):
    import pandas as pd

    calls = fetch._calls(dt.date(2026, 3, 1), f"{tmp_dir}/archive", f"{tmp_dir}/run", f"{tmp_dir}/finished",
                         fetch.FetchPolicy(pause_s=0.0), lambda: MadeUpService({1.0: [200], 2.0: [500]}), lambda s: None)
    cities = pd.DataFrame({"id": [1, 2], "lat": [1.0, 2.0], "lng": [0.0, 0.0]})
    first, again = (list(calls(iter([cities])))[0] for _ in range(2))
    assert first.equals(again) and list(first["status"]) == ["written", "skipped"]


def test_archive_round_trip_replaces_same_name(spark, tmp_dir):
    rows = [("weather_1_2026-03-01.json", "2026-03-01T06:00:00", body(7)),
            ("weather_1_2026-03-01.json", "2026-03-01T09:00:00", body(7, tmax=31.0)),
            ("weather_2_2026-03-02.json", "2026-03-02T06:00:00", body(7)[:30])]
    root = f"{tmp_dir}/archive"
    listing = archive.write_archive(snap_ops.classified_versions(snapshots(spark, rows)), root)
    assert listing.count() == 2
    back = archive.read_archive(spark, root)
    got = {r.file_name: r.body for r in back.collect()}
    assert got == {"weather_1_2026-03-01.json": body(7, tmax=31.0),
                   "weather_2_2026-03-02.json": body(7)[:30]}
    newer = [("weather_1_2026-03-01.json", "2026-03-01T12:00:00", body(7, tmax=12.0))]
    archive.write_archive(snap_ops.classified_versions(snapshots(spark, newer)), root)
    got = {r.file_name: r.body for r in archive.read_archive(spark, root).collect()}
    assert got["weather_1_2026-03-01.json"] == body(7, tmax=12.0) and len(got) == 2


def test_json_folder_reads_only_json_files(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/bronze/2026-03-01")
    for name, text in (("weather_1_2026-03-01.json", body(7)),
                       ("weather_2_2026-03-01.json.tmp", body(7))):
        with open(f"{tmp_dir}/bronze/2026-03-01/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    got = archive.read_json_folder(spark, f"{tmp_dir}/bronze").collect()
    assert [r.file_name for r in got] == ["weather_1_2026-03-01.json"]
    assert snap_ops.read_bronze(archive.read_json_folder(spark, f"{tmp_dir}/bronze")).count() == 7


def test_catalog_csv_by_header_name(spark, tmp_dir):
    path = f"{tmp_dir}/catalog.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,population,city_ascii,country,lat,lng,admin_name,city,iso2,iso3,capital\n")
        fh.write("7,3950000.0,Alpha,Morocco,33.5,-7.5,Région,Alpha,MA,MAR,primary\n")
        fh.write("8,,\"Beta, Gamma\",Morocco,34.0,-6.8,Région,Beta,MA,MAR,\n")
    df = catalog_csv.read_catalog_csv(spark, path)
    rows = sorted(df.collect(), key=lambda r: r.line_no)
    assert [(r.id, r.city_ascii, r.population) for r in rows] == [
        (7, "Alpha", 3950000.0), (8, "Beta, Gamma", None)]
    assert rows[0].line_no < rows[1].line_no
    with pytest.raises(Exception):
        catalog_csv.read_catalog_csv(spark, f"{tmp_dir}/missing.csv").count()


@pytest.mark.parametrize("split_bytes", ["40", "97", "128m"])
def test_records_are_numbered_over_files_of_any_splits(spark, tmp_dir, split_bytes):
    draw, want = random.Random(7), []
    text = lambda: "".join(draw.choices(['a', ' ', '"', ',', '\n', '\r\n', 'é', 'NA'], k=draw.randint(0, 9)))
    for k in range(4):
        with open(f"{tmp_dir}/part-{k}.csv", "w", encoding="utf-8", newline="") as file:
            names = ["id", "city", "lat"] if k % 2 else ["lat", "id", "city"]  # each file has its own order
            writer = csv.DictWriter(file, names, lineterminator="\r\n" if k == 3 else "\n")
            writer.writeheader()
            for _ in range(draw.choice([0, 1, 40])):
                row = {"id": len(want), "city": text(), "lat": draw.choice(["", "NaN", "1.5"])}
                writer.writerow(row)
                want.append((len(want) + 1, row["id"], row["city"] or None, 1.5 if row["lat"] == "1.5" else None))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = catalog_csv.read_records(spark, tmp_dir, T.StructType.fromDDL("id long, city string, lat double"))
        assert sorted(map(tuple, found.collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_archive_round_trip_on_the_tables(spark, sf_small, tmp_dir):
    from riskcast.plans import inputs

    classified = inputs.classified(spark, sf_small)
    archive.write_archive(classified, f"{tmp_dir}/archive")
    back = snap_ops.classified_versions(archive.read_archive(spark, f"{tmp_dir}/archive"))
    want = sorted((r.file_name, r.body, r.reason) for r in classified.collect())
    got = sorted((r.file_name, r.body, r.reason) for r in back.collect())
    assert got == want


def test_combined_sources_pick_the_latest_version_across_them(spark, tmp_dir):
    older = snapshots(spark, [("weather_1_2026-03-01.json", "2026-03-01T06:00:00", body(7))])
    newer = snapshots(spark, [("weather_1_2026-03-01.json", "2026-03-01T08:00:00",
                               body(7, tmax=33.0))])
    combined = archive.combine_archives(older, newer)
    assert combined.count() == 2
    kept = snap_ops.classified_versions(combined).collect()
    assert len(kept) == 1 and kept[0].body == body(7, tmax=33.0)
