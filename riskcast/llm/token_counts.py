"""How many tokens each section of a document takes.

Tokens depend on their neighbours, so sections are not encoded one by one: the
whole document is, and its tokens are then attributed to the sections by their
place. A byte-level vocabulary loses nothing, so the lengths of a text's tokens add
up to the text, and running sums give every token's span.

A token that crosses a border is attributed by a stated rule: to the section of its
``first`` byte, to that of its ``last`` byte, or to each by its ``share`` of bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.llm.batches import of_schema, slices
from riskcast.llm.tokens import encoder
from riskcast.llm.words import text_bytes

RULES = ("first", "last", "share")
_LINE_FEED = 10


def token_bytes(vocabulary: str) -> np.ndarray:
    """Length in bytes of each token of a byte-level vocabulary, which writes every byte
    as one character; added tokens are written as they are."""
    tokenizer = encoder(vocabulary).tokenizer
    if not encoder(vocabulary).by_piece:
        raise ValueError("token spans need a byte-level vocabulary")
    added = {k: len(v.content.encode()) for k, v in tokenizer.get_added_tokens_decoder().items()}
    sizes = np.zeros(encoder(vocabulary).size, np.int64)
    for token, k in tokenizer.get_vocab().items():
        sizes[k] = added.get(k, len(token))
    return sizes


def count_between(borders: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens between consecutive ``borders``, for tokens that end at ``ends`` (bytes,
    ascending) and lie side by side."""
    if rule == "first":
        before = np.searchsorted(np.concatenate([[0], ends[:-1]]), borders) if len(ends) else borders * 0
    elif rule == "last":
        before = np.searchsorted(ends, borders, "right")
    else:
        before = np.interp(borders, np.concatenate([[0], ends]), np.arange(len(ends) + 1))
    return np.diff(before).astype(np.float64)


def count_by_section(docs: DataFrame, vocabulary: str, rule: str = "first",
                     starts: str | None = None) -> DataFrame:
    """Tokens per section of ``docs`` (doc_id, text): one row per section with doc_id,
    section (from 0), start, n_chars (code points) and n_tokens.

    Sections are the lines of a text, each with its line feed, or begin at the
    ascending code points listed in the array column ``starts``; text before the
    first of them belongs to it, and starts beyond the end give empty sections. A
    missing or empty text, or one without starts, is one section. A document's
    counts add up to its tokens. Repeated and missing ids are documents like any
    other; other columns are left out.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches):
        encode, sizes = encoder(vocabulary), token_bytes(vocabulary)
        schema = pa.schema([("doc_id", pa.int64()), ("section", pa.int64()), ("start", pa.int64()),
                            ("n_chars", pa.int64()), ("n_tokens", pa.float64())])
        for batch in slices(batches, "text"):
            raw, bounds = text_bytes(batch.column("text"))
            chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # code points before a byte
            if starts is None:
                cut = np.flatnonzero(raw == _LINE_FEED) + 1
                doc = np.searchsorted(bounds, cut, "right") - 1
                inside = cut < bounds[np.searchsorted(bounds, cut - 1, "right")]
                cut, doc = cut[inside], doc[inside]
            else:
                cut, doc = _listed(batch.column("starts"), chars, bounds)
            # Every text opens with a section at its first byte.
            doc = np.concatenate([np.arange(batch.num_rows), doc])
            cut = np.concatenate([bounds[:-1], cut])
            order = np.lexsort((cut, doc))
            doc, cut = doc[order], cut[order]
            ids, _ = encode.encode(batch.column("text"))
            borders = np.append(cut, len(raw))
            n_tokens = count_between(borders, np.cumsum(sizes[ids]), rule)
            first = np.searchsorted(doc, np.arange(batch.num_rows))
            yield of_schema(schema, [
                batch.column("doc_id").take(pa.array(doc)), np.arange(len(doc)) - first[doc],
                chars[cut] - chars[bounds[doc]], np.diff(chars[borders]), n_tokens])

    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text")]
    if starts is not None:
        columns.append(F.col(starts).cast("array<long>").alias("starts"))
    return docs.select(*columns).mapInArrow(
        count, "doc_id long, section long, start long, n_chars long, n_tokens double")


def _listed(starts: pa.Array, chars: np.ndarray, bounds: np.ndarray):
    """Bytes at which the listed sections but each text's first one begin, and their texts."""
    sizes = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(starts)), sizes)
    wanted = starts.flatten().fill_null(0).to_numpy(zero_copy_only=False)
    later = np.arange(len(doc)) > np.searchsorted(doc, doc)
    doc, wanted = doc[later], np.maximum(wanted[later], 0)
    at = np.searchsorted(chars, chars[bounds[doc]] + wanted, "left")
    return np.clip(at, bounds[doc], bounds[doc + 1]), doc
