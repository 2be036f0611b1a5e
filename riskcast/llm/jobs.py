"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame.

Each runs one operator with production parameters over a whole table and adds
the short digests by which a result can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcast.llm import (fingerprints, katz, language, main_text, packing, phrase_index,
                          sequence_files, shards, similar_texts, token_counts, url_filter)
from riskcast.llm.tokens import vocabulary_path
from riskcast.session import new_work_dir
from riskcast.sources.tables import table_path

URL_RULES = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"),
             url_filter.Rule("allow", "www.example.com", "/en/"),
             url_filter.Rule("block", "net", "/es/"), url_filter.Rule("block", "net", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items occur in each document, and in how many of its words."""
    found = phrase_index.contamination(_table(spark, folder, "documents", "doc_id", "text"),
                                       _table(spark, folder, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def sequence_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as Arrow sequence files, and read every document back."""
    root = new_work_dir(spark, "sequences")
    sequence_files.write_sequences(_table(spark, folder, "documents", "doc_id", "text"), root,
                                   vocabulary_path(), end_id=0)
    return sequence_files.read_documents(spark, root).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text after an edit, and how alike they are."""
    found = fingerprints.compare_with_edits(_table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards of bounded size; which shard holds each of them."""
    written = shards.write_shards(_table(spark, folder, "documents", "doc_id", "text"),
                                  new_work_dir(spark, "shards"))
    return written.select("doc_id", "shard", "shard_bytes")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    judged = url_filter.judge(_table(spark, folder, "pages", "page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, the documents being encoded whole."""
    return token_counts.count_by_section(_table(spark, folder, "documents", "doc_id", "text"),
                                         vocabulary_path())


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into windows of 2048 ids with their lexical neighbours."""
    pieces = packing.pack_documents(_table(spark, folder, "documents", "doc_id", "text"),
                                    vocabulary_path(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a fifth of them, chosen by id, is held out
    of the training."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out).select("text", "lang"))
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_texts.near_duplicates(_table(spark, folder, "documents", "doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract(_table(spark, folder, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a bigram model of nine tenths of them, chosen by id."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return katz.score_texts(docs.withColumn("learned", learned)).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
