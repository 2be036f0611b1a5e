"""The world catalog and layer tables as headed CSV files.

Columns are matched by header name, in any order, and cast to the declared
schema; under ANSI mode a value that does not parse fails the read. A missing
file fails too.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcast.schemas import CITY_CATALOG


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType,
                    required: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed CSV, picking declared columns by header name.

    Declared columns absent from the header come out NULL, unless listed in
    ``required``, which raises.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    present = set(raw.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, record, line, value, is_header): the lines of headed CSV files with the number of the record
    they belong to, counted from 1 over all files by name; headers have their file's next number too.

    Files are read in splits of any size. A line starts a record if an even number of quotes stands before
    it in its file, which needs the parity of all earlier splits. So lines and quotes are counted per split
    first, one small row each, and running totals over these are added inside the splits.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line"), "value",
        F.regexp_count("value", F.lit('"')).alias("quotes"))
    place = ["name", "file", "split"]
    inside = Window.partitionBy(*place).orderBy("line")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    splits = lines.groupBy(*place).agg(
        (F.sum("quotes") % 2).alias("turns"), F.count_if(F.col("odd") == 0).alias("n_even"), F.count_if(F.col("odd") == 1).alias("n_odd"))
    splits = splits.withColumn("turned", F.coalesce(F.sum("turns").over(
        Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2)
    # Every file's first record is its header.
    starts = F.when(F.col("turned") == 0, F.col("n_even")).otherwise(F.col("n_odd")) - (F.col("split") == 0).cast("int")
    splits = splits.select(*place, "turned", F.coalesce(F.sum(starts).over(  # one row per split
        Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    lines = lines.join(splits, place)
    starts_here = (F.col("odd") == F.col("turned")).cast("int")
    number = F.sum(starts_here).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    first = (F.col("split") == 0).cast("int")
    return lines.select("file", "split", "line", "value", (F.col("offset") + number - first).alias("record"),
                        ((first == 1) & (number == 1)).alias("is_header"))


def read_records(spark: SparkSession, path: str, schema: T.StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """``record_no`` and the columns of ``schema`` of every record of headed CSV files.

    ``path`` is a file, or a folder whose files are read in the order of their names. record_no counts the
    records of the whole delivery from 1, without headers. Columns are picked by each file's own header;
    those it lacks are null, or fail if ``required``. Values may hold line breaks in quotes and keep their
    blanks; only an empty text or a NaN is null. The numbers do not depend on how the reading is divided.
    """
    lines = _numbered_lines(spark, path)
    headers = [r.value for r in lines.where("is_header").select("value").distinct().collect()]  # one per layout
    ended = lambda c: F.regexp_replace(c, "\r$", "")
    records = lines.where("NOT is_header").groupBy("file", "record").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("split", "line", "value"))), lambda x: x["value"]), "\n").alias("text"))
    records = records.join(lines.where("is_header").select("file", F.col("value").alias("header")), "file")
    found = None
    for header in headers:
        names = next(csv.reader([header.removeprefix("\ufeff").rstrip("\r")]))
        missing = [c for c in required if c not in names]
        if missing:
            raise ValueError(f"{path}: missing columns {missing}")
        texts = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(names))])
        parsed = F.from_csv(ended(F.col("text")), texts.simpleString()[7:-1].replace(":", " "), {
            "quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "mode": "PERMISSIVE"})
        own = records.where(F.col("header") == header).select(F.col("record").alias("record_no"), parsed.alias("r"))
        cells = {name: F.nullif(F.col(f"r.c{k}"), F.lit("")) for k, name in enumerate(names)}
        cast = lambda f: F.nanvl(cells[f.name].cast("double"), F.lit(None)) if f.dataType == T.DoubleType() \
            else cells[f.name].cast(f.dataType)
        own = own.select("record_no", *[
            (cast(f) if f.name in cells else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
        found = own if found is None else found.unionByName(own)
    if found is None:
        raise ValueError(f"{path}: no header line")
    return found


def read_catalog_csv(spark: SparkSession, path: str, order_column: str = "line_no") -> DataFrame:
    """Read a world catalog delivery; without a ``line_no`` column the place of each record is its number."""
    header = spark.read.option("header", True).csv(path).columns
    required = ("city_ascii", "country", "id")
    if order_column in header:
        return read_headed_csv(spark, path, CITY_CATALOG, required=required)
    fields = [f for f in CITY_CATALOG.fields if f.name != order_column]
    return read_records(spark, path, T.StructType(fields), required).withColumnRenamed("record_no", order_column)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a layer as a headed CSV."""
    df.write.mode("overwrite").option("header", True).csv(path)
