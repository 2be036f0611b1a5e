"""Document fingerprints from closed syncmers, in DataFrame expressions only.

Of all runs of eight characters in a text, those are anchors whose smallest inner run
of six, by hash, is the first or the last one. Whether a run is an anchor depends on
its characters alone, so a passage has the same anchors wherever it stands, in any
script. About two thirds of all runs are anchors, and every passage of nine characters
holds at least one. A fingerprint keeps the 64 anchors with the smallest hashes, from which the
likeness of two texts (Jaccard, over anchors) is estimated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcast.session import ensure_checkpoint_dir

RUN, INNER = 8, 6  # characters of an anchor, and of the inner runs that decide
BLOCK = 64  # characters; short blocks, as reaching a character takes time by its place in the block
KEPT = 64
RANGE_BYTES = 64 << 20  # of text, in one range of ids


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _anchors(text: Column, made) -> Column:
    """``made(position of the first character, hash)`` for each anchor of ``text``, in order."""
    last = RUN - INNER  # place of a run's last inner run

    def of_block(block: Column, number: Column) -> Column:
        inner = F.transform(F.sequence(F.lit(1), F.length(block) - INNER + 1),
                            lambda i: F.xxhash64(F.substring(block, i, F.lit(INNER))))

        def closed(hashes: Column) -> Column:
            # Only one inner run lies between the first and the last.
            places = F.filter(F.sequence(F.lit(0), F.size(hashes) - last - 1), lambda i: F.least(
                F.get(hashes, i), F.get(hashes, i + last)) <= F.get(hashes, i + 1))
            return F.transform(places, lambda i: made(
                number.cast("long") * BLOCK + i, F.xxhash64(F.get(hashes, i), F.get(hashes, i + last))))

        return _with(inner, closed)

    # Blocks overlap, so that every run lies in the block that it starts in; a shorter rest has none.
    blocks = F.lit(f"(?s)(?=(.{{{RUN},{BLOCK + RUN - 1}}})).{{1,{BLOCK}}}")
    return F.flatten(F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), blocks), of_block))


def with_anchors(texts: DataFrame, text: str, anchors: str) -> DataFrame:
    """Add ``anchors``, an array of (position of the first character, hash), to ``texts``. Missing texts
    and those under eight characters have none, and one of eight may have none."""
    return texts.withColumn(anchors, _anchors(F.col(text), lambda position, value: F.struct(
        position.alias("position"), value.alias("hash"))))


def with_fingerprint(texts: DataFrame, text: str, fingerprint: str) -> DataFrame:
    """Add ``fingerprint`` to ``texts``: the smallest anchor hashes (32 bits), ascending. A text without
    an anchor has the hash of the whole text instead; missing and empty texts have none."""
    short = lambda value: value.bitwiseAND(F.lit(0xFFFFFFFF))
    found = F.slice(F.sort_array(F.array_distinct(_anchors(F.col(text), lambda _, value: short(value)))), 1, KEPT)
    return texts.withColumn(fingerprint, _with(found, lambda x: F.when(
        (F.size(x) == 0) & (F.length(text) > 0), F.array(short(F.xxhash64(text)))).otherwise(x)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each anchor."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors, 0 to 1; 1 for equal fingerprints."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    common = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when(a == b, 1.0).otherwise(common / F.greatest(F.size(smallest), F.lit(1)))


def _ranges(ids: DataFrame, n: int) -> Column:
    """The number of the range of ``doc_id`` that a row belongs to, of about ``n`` ranges with
    equally many rows; rows without id have a range of their own, -1."""
    steps = [k / n for k in range(1, n)] or [0.5]
    borders = sorted(set(ids.agg(F.percentile_approx("doc_id", steps, 10_000)).first()[0] or []))
    # Two short searches instead of one along all borders.
    width = max(1, int(len(borders) ** 0.5))
    groups = [borders[k:k + width] for k in range(0, len(borders), width)]
    if not groups:
        return F.when(F.col("doc_id").isNull(), -1).otherwise(0)
    below = lambda array: F.size(F.filter(array, lambda x: x < F.col("doc_id")))
    number = lambda values: F.array(*[F.lit(x).cast("long") for x in values])
    group = F.greatest(below(number([g[0] for g in groups])), F.lit(1)) - 1
    inside = F.get(F.array(*[number(g) for g in groups]), group)
    return F.when(F.col("doc_id").isNull(), -1).otherwise(group * width + below(inside))


def with_next(docs: DataFrame, columns: list[str], prepare=lambda docs: docs) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the document that follows in descending order of
    ``doc_id``; the first one follows the last. ``prepare`` adds columns to ``docs`` beforehand.

    Documents are dealt out by ranges of ids, and a window orders each range; what
    follows a range's last document is the first of the next range. Documents of the
    same id are ordered by their texts, those without id come last.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    ids = docs.select("doc_id")
    part = _ranges(ids, n)
    heads = ids.groupBy(part.alias("_range")).agg(F.max("doc_id").alias("_head"))
    found = sorted(heads.collect(), reverse=True)  # one row per range
    if not found:
        return prepare(docs).withColumn("next", F.struct(*columns))
    after = [(r["_range"], *found[(k + 1) % len(found)]) for k, r in enumerate(found)]
    followers = spark.createDataFrame(after, "_after int, _range int, _head long")
    numbered = docs.withColumns({"_range": part, "_tie": F.xxhash64("text")})
    firsts = numbered.join(F.broadcast(followers.withColumnRenamed("_range", "_of")),  # n rows
                           F.col("doc_id").eqNullSafe(F.col("_head")) & (F.col("_range") == F.col("_of")))
    firsts = prepare(firsts.checkpoint()).groupBy("_after").agg(F.max_by(F.struct(*columns), "_tie").alias("_first"))
    order = Window.partitionBy("_range").orderBy(F.col("doc_id").desc_nulls_last(), F.col("_tie").desc())
    led = prepare(numbered).repartition(n, "_range").withColumn("next", F.lead(F.struct(*columns)).over(order))
    joined = led.join(firsts, (F.col("_range") == F.col("_after")) & F.col("next").isNull(), "left")
    return joined.withColumn("next", F.coalesce("next", "_first")).drop("_range", "_tie", "_after", "_first")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints tell an edited text from another one, for each of ``docs`` (doc_id, text).

    The edited text has its last third replaced by the start of the next document (in
    descending order of doc_id). One row per document: doc_id, n_chars, edited, both
    fingerprints, and the likeness of the text's fingerprint to the edited text's
    (near_edited) and to the next document's (near_next). A missing text counts as
    empty; other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts, ["text", "own"], lambda docs: with_fingerprint(docs, "text", "own"))
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = paired.select(
        "doc_id", n.cast("long").alias("n_chars"), "own", F.col("next.own").alias("following"),
        F.concat(F.substring("text", F.lit(1), n - cut),
                 F.substring(F.col("next.text"), F.lit(1), cut)).alias("edited"))
    return with_fingerprint(edited, "edited", "changed").select(
        "doc_id", "n_chars", "edited", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
