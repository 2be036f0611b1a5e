"""Fetching daily forecasts for the selected cities from a web service, as a Spark job.

Cities are spread over a few partitions, and each calls the service for its cities in turn.
A valid response is written to the archive at once. A timeout or connection error is tried
again (3 attempts, waiting 2 s, then 4 s, while other cities go on); any other error, or a
response that is not JSON, skips the city. After each call the partition pauses, scaled by the
partition count so that the whole job keeps the service's request rate.

HTTP 429 means that the quota is spent. The task that meets it leaves a stop mark in the shared
work folder, which every task looks for before each call. A ledger keeps the finished cities, so
the next run takes the others. Each finished city also leaves a mark of its own, by which a task
that Spark repeats calls the service for none of them again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcast.sources.archive import file_system, put_file
from riskcast.sources.versioned import VersionedTable

FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
# Daily variables requested for each city, in request order.
DAILY_VARIABLES = (
    "temperature_2m_max", "temperature_2m_min", "precipitation_sum",
    "precipitation_probability_max", "wind_speed_10m_max", "wind_gusts_10m_max",
    "weather_code",
)

WRITTEN, SKIPPED, OPEN = "written", "skipped", "open"
OUTCOMES = "city_id long, file_name string, status string, run_no int"


class QuotaExceeded(RuntimeError):
    """The service answered 429; responses fetched before are in the archive."""


class TransientError(Exception):
    """A timeout or connection failure worth retrying."""


Transport = Callable[[str, dict, float], tuple[int, str]]


@dataclass(frozen=True)
class FetchPolicy:
    url: str = FORECAST_URL
    forecast_days: int = 7
    timeout_s: float = 10.0
    attempts: int = 3
    backoff_s: tuple = (2.0, 4.0)
    pause_s: float = 1.0
    partitions: int = 4

    def params(self, city) -> dict:
        """The query of a request for ``city`` (id, lat, lng)."""
        return {"latitude": float(city.lat), "longitude": float(city.lng), "daily": ",".join(DAILY_VARIABLES),
                "forecast_days": self.forecast_days, "timezone": "auto"}


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET with the standard library; network failures become ``TransientError``."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, ""
    except (urllib.error.URLError, TimeoutError, ConnectionError) as err:
        raise TransientError(str(err)) from err


def _valid_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def _calls(day: dt.date, archive_root: str, run_root: str, finished_root: str, policy: FetchPolicy,
           transport_factory: Callable[[], Transport], sleep: Callable[[float], None]):
    """The function that each task runs over its cities."""
    def fetch(batches: Iterator):
        import pandas as pd

        archive_fs, archive = file_system(f"{archive_root}/snapshot_date={day}")
        fs, run = file_system(run_root)
        finished = file_system(finished_root)[1]
        archive_fs.create_dir(archive, recursive=True)
        for folder in (run, finished):
            fs.create_dir(folder, recursive=True)
        transport, stop = transport_factory(), f"{run}/stop"
        exists = lambda path: fs.get_file_info(path).is_file

        def finish(city, status):
            put_file(fs, finished, str(city.id), status.encode())
            return status

        def call(city, attempt):
            """The city's status, or None where it is to be tried again."""
            try:
                code, text = transport(policy.url, policy.params(city), policy.timeout_s)
            except TransientError:
                return None if attempt < policy.attempts else finish(city, SKIPPED)
            if code == 429:
                put_file(fs, run, "stop", b"")
                return OPEN
            if code != 200 or not _valid_json(text):
                return finish(city, SKIPPED)
            put_file(archive_fs, archive, file_name(city.id, day), text.encode("utf-8"))
            return finish(city, WRITTEN)

        for cities in batches:
            waiting = deque((0.0, 1, city) for city in cities.itertuples(index=False))
            retries, found = deque(), []
            while waiting or retries:
                # Other cities are fetched while one waits for its next attempt.
                ready = retries and (not waiting or retries[0][0] <= time.monotonic())
                due, attempt, city = retries.popleft() if ready else waiting.popleft()
                if due > time.monotonic():
                    sleep(due - time.monotonic())
                if exists(f"{finished}/{city.id}"):  # by an earlier attempt of this task
                    with fs.open_input_stream(f"{finished}/{city.id}") as known:
                        status = known.read().decode()
                elif exists(stop):
                    status = OPEN
                else:
                    status = call(city, attempt)
                    sleep(policy.pause_s * policy.partitions)
                if status is None:
                    wait = policy.backoff_s[min(attempt, len(policy.backoff_s)) - 1]
                    retries.append((time.monotonic() + wait, attempt + 1, city))
                    retries = deque(sorted(retries, key=lambda r: r[0]))
                else:
                    found.append((city.id, file_name(city.id, day), status))
            yield pd.DataFrame(found, columns=["city_id", "file_name", "status"])

    return fetch


def file_name(city_id: int, day: dt.date) -> str:
    return f"weather_{city_id}_{day}.json"


class FetchJob:
    """Fetching one day's forecasts of ``cities`` (id, lat, lng; one row per id), in as many runs as the
    service's quota takes. ``work_root`` keeps what is finished; use one per fetch."""

    def __init__(self, spark: SparkSession, cities: DataFrame, day: dt.date, archive_root: str, work_root: str,
                 policy: FetchPolicy = FetchPolicy()):
        self.spark, self.cities, self.day, self.policy = spark, cities.select("id", "lat", "lng"), day, policy
        self.archive_root, self.work_root = archive_root.rstrip("/"), work_root.rstrip("/")
        self.ledger = VersionedTable(spark, f"{self.work_root}/ledger", T.StructType.fromDDL(OUTCOMES))

    def finished(self) -> DataFrame:
        """city_id, file_name, status (written or skipped) and run_no of every finished city."""
        return self.ledger.read()

    def run(self, transport_factory: Callable[[], Transport] = lambda: http_transport,
            sleep: Callable[[float], None] = time.sleep) -> int:
        """Fetch the open cities until all are finished or a request is refused; returns how many are left."""
        done = self.finished()
        run_no = (done.agg(F.max("run_no")).first()[0] or 0) + 1
        left = self.cities.join(done.select(F.col("city_id").alias("id")), "id", "left_anti")
        run_root = f"{self.work_root}/runs/{uuid.uuid4().hex}"
        calls = _calls(self.day, self.archive_root, f"{run_root}/signals", f"{self.work_root}/finished", self.policy,
                       transport_factory, sleep)
        # Stored before anything else reads them, so that no request is made twice.
        left.repartition(self.policy.partitions, "id").mapInPandas(
            calls, "city_id long, file_name string, status string").write.parquet(f"{run_root}/outcomes")
        outcomes = self.spark.read.schema("city_id long, file_name string, status string").parquet(f"{run_root}/outcomes")
        self.ledger.add(outcomes.where(F.col("status") != OPEN).withColumn("run_no", F.lit(run_no)))
        return outcomes.where(F.col("status") == OPEN).count()
