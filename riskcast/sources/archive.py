"""The forecast archive on a file system: one response file per city and fetch day.

``write_archive`` lays the kept version of every file out as
``<root>/snapshot_date=<day>/<file_name>`` with the body as the file's whole
content; rewriting a name replaces that file, so a same-day re-fetch replaces
the earlier one. ``read_archive`` / ``read_json_folder`` read a folder tree of
``*.json`` responses back (one document per file, any indentation). Both return the archive table's shape (file_name, fetched_at,
body), with the file's modification time as its arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcast.session import new_work_dir

LISTING = {"file_name": "string", "city_id": "long", "snapshot_date": "date", "fetched_at": "timestamp",
           "n_bytes": "long"}


def file_system(uri: str):
    """Arrow's file system for ``uri`` and the path in it; Hadoop's names for S3 are understood."""
    import pyarrow.fs as pafs

    scheme, sep, rest = uri.partition("://")
    return pafs.FileSystem.from_uri(f"s3://{rest}" if sep and scheme in ("s3a", "s3n") else uri)


def put_file(fs, folder: str, name: str, data: bytes) -> None:
    """Write a file under a hidden temporary name, then rename it over any earlier one: a retried task
    writes the same bytes again, and a reader never sees half a file."""
    import uuid

    temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(temporary) as out:
        out.write(data)
    fs.move(temporary, f"{folder}/{name}")


def _archive_writer(root: str):
    """The function each task runs: write its files, then report what it wrote."""
    import pyarrow as pa

    def write(batches):
        fs, base = file_system(root)
        made = set()
        for batch in batches:
            sizes = []
            for day, name, body in zip(*(batch.column(c).to_pylist() for c in ("snapshot_date", "file_name", "body"))):
                folder = f"{base}/snapshot_date={day}"
                if folder not in made:
                    fs.create_dir(folder, recursive=True)
                    made.add(folder)
                data = body.encode("utf-8")
                put_file(fs, folder, name, data)
                sizes.append(len(data))
            columns = [batch.column(c) for c in list(LISTING)[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64())], names=list(LISTING))

    return write


def write_archive(classified: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Write one file per kept version, ``<root>/snapshot_date=<day>/<file_name>``,
    replacing a file of the same name; returns what the tasks wrote: one row per file with
    its size in bytes.

    Tasks write their files directly through Arrow's file system layer (local,
    HDFS or object stores), so there is no per-file commit step on the driver.
    """
    spark = classified.sparkSession
    rows = classified.select(*list(LISTING)[:-1], "body")
    report, schema = new_work_dir(spark, "archive-listing"), ", ".join(f"{k} {v}" for k, v in LISTING.items())
    rows.repartition(partitions or spark.sparkContext.defaultParallelism, "file_name").mapInArrow(
        _archive_writer(root), schema).write.parquet(report)
    return spark.read.schema(schema).parquet(report)


def _whole_files(spark: SparkSession, root: str, **options) -> DataFrame:
    """Whole files as one row each. ``text()`` takes ``wholetext`` as an argument
    (its default would override a reader option of the same name)."""
    reader = spark.read
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.text(root, wholetext=True)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read an archive written by ``write_archive``."""
    return read_json_folder(spark, root)


def read_json_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``*.json`` file below ``root``, recursively, one document per file;
    unfinished downloads (``.tmp``, ``.incomplete``) are not matched."""
    files = _whole_files(spark, root, recursiveFileLookup=True, pathGlobFilter="*.json")
    return files.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("fetched_at"),
                        F.col("value").alias("body"))


def combine_archives(*sources: DataFrame) -> DataFrame:
    """One archive from several sources (a table, folders of files), aligned by
    column name and keeping every row; version selection happens downstream."""
    if not sources:
        raise ValueError("no archive source given")
    out = sources[0].select("file_name", "fetched_at", "body")
    for src in sources[1:]:
        out = out.unionByName(src.select("file_name", "fetched_at", "body"),
                              allowMissingColumns=True)
    return out
