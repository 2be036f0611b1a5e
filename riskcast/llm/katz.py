"""Scores of texts under a word-bigram language model with Katz backoff, learned from the same table.

The probability of a word after another is its Good-Turing discounted share of what followed there in
the training texts; a word that never followed backs off to its discounted share of all words, and a
word that was never seen to the mass that this discount frees. The weight of each backoff normalises
its context exactly, so all words and the unknown one add up to 1 after every word.

Model and texts are too large to send either to the other. So the bigrams of a block of texts go to
partitions by the word they predict, each once per block with the texts it stands in. A partition
then knows all counts of its words: it returns what they add to the score of each text, sums per
context for the backoff weights, and the few bigrams that training texts lack. Only those are joined
with the stored weights of their contexts, which ends the recursion. Words that would overfill a
partition are spread over several by the word before them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.llm.batches import return_freed_memory, slices
from riskcast.llm.words import NOT_SPACE, mix, word_hashes
from riskcast.session import new_work_dir

DISCOUNTED = 5  # counts up to this are discounted by Good and Turing's estimate
KEPT = 0.999  # share that larger counts keep, so that every context has mass left for other words
TEXTS_PER_BLOCK = 1 << 15
BLOCK_BYTES = 12 << 20
BUCKET_TOKENS = 4_000_000
COUNTED_BYTES, COUNTED_WORDS = 2 << 20, 1_000_000  # of text, and distinct words: counted at once

END = np.uint64(0x5BD1E995A3C59AC3)  # stands for the end of a text, and for what precedes its first word
_RANKS = range(1, DISCOUNTED + 2)
_PARTIAL = np.dtype([("text", "<u2"), ("known", "<u4"), ("base", "<f8"), ("score", "<f8"),
                     ("n", "<u4", (DISCOUNTED + 1,))])
_TEXT = np.dtype([("doc_id", "<i8"), ("missing", "?"), ("learned", "?"), ("n_tokens", "<u4")])
_POSTINGS = "bucket int, block long, texts binary, words binary, n_before binary, before binary, n_tokens binary, text binary"
_COUNTED = ("block long, texts binary, partial binary, text int, before long, "
            + ", ".join(f"n{r} int" for r in _RANKS) + ", more long, mass double")


def kept_shares(counts: list[int]) -> np.ndarray:
    """The share that a count of 1, 2, .. keeps after Katz's discount, and last that of any larger one.

    ``counts`` tells how many n-grams occur once, twice and so on. Where they are too few for Good and
    Turing's estimate to lie between 0 and 1, every count of up to five gives up a half.
    """
    n = np.array(counts, float)
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        common = (DISCOUNTED + 1) * n[-1] / n[0]
        shares = ((r + 1) * n[1:] / n[:-1] / r - common) / (1 - common)
    if not (np.isfinite(shares).all() and (shares > 0).all() and (shares < 1).all()):
        shares = (r - 0.5) / r
    return np.append(shares, KEPT)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each text's followed by an end, and the text of each."""
    words, first = word_hashes(texts, NOT_SPACE)
    n = np.diff(first)
    tokens = np.full(len(words) + len(n), END)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(n)), n)] = words
    return tokens, np.repeat(np.arange(len(n), dtype=np.int32), n + 1)


def _count_words(batches):
    def add_up(words, n, n_all):
        words, place = np.unique(words, return_inverse=True)
        return words, *(np.bincount(place, x, len(words)).astype(np.int64) for x in (n, n_all))

    def count(found):
        words, n, n_all = add_up(*(np.concatenate(x) for x in zip(*found)))
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(n_all)],
                                          names=["word", "n", "n_all"])

    found = []  # the words of each slice with their numbers, far fewer than its tokens
    for batch in slices(batches, "text", COUNTED_BYTES):
        tokens, text = _tokens(batch.column("text"))
        learned = batch.column("learned").to_numpy(zero_copy_only=False).astype(bool)
        found.append(add_up(tokens, learned[text], None))
        if sum(len(x[0]) for x in found) > COUNTED_WORDS:
            yield count(found)
            found = []
    if found:
        yield count(found)
    del found
    return_freed_memory()


def _blocks(batches):
    """Tables of many texts from batches of a few."""
    parts, size, rows = [], 0, 0
    for batch in slices(batches, "text", BLOCK_BYTES):
        for part in (batch.slice(k, TEXTS_PER_BLOCK) for k in range(0, batch.num_rows, TEXTS_PER_BLOCK)):
            n = part.column("text").nbytes
            if parts and (size + n > BLOCK_BYTES or rows + part.num_rows > TEXTS_PER_BLOCK):
                yield pa.Table.from_batches(parts).combine_chunks()
                parts, size, rows = [], 0, 0
            parts, size, rows = [*parts, part], size + n, rows + part.num_rows
    if parts:
        yield pa.Table.from_batches(parts).combine_chunks()


def _planes(values: np.ndarray) -> bytes:
    """The upper six bytes of each value, first bytes first: neighbours in order share them."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, 2:].T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    values = np.zeros((len(data) // 6, 8), np.uint8)
    values[:, 2:] = np.frombuffer(data, np.uint8).reshape(6, -1).T
    return values.view(np.uint64)[:, 0]


def _deal(n_buckets: int, spread: dict[int, int]):
    """Rows that hold the bigrams of a block for one bucket each."""
    heavy = np.array(sorted(spread), np.uint64)
    ways = np.array([spread[x] for x in sorted(spread)], np.uint64)

    def deal(batches):
        for number, table in enumerate(_blocks(batches)):
            ids, learned = table.column("doc_id").combine_chunks(), table.column("learned").to_numpy().astype(bool)
            found, n = [], 0
            for part in slices(table.to_batches(), "text", COUNTED_BYTES):
                own, text = _tokens(part.column("text"))
                found.append((own, text + np.int32(n)))
                n += part.num_rows
            tokens, text = (np.concatenate(x) for x in zip(*found))
            del found, own
            texts = np.zeros(len(learned), _TEXT)
            texts["doc_id"], texts["missing"] = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
            texts["learned"], texts["n_tokens"] = learned, np.bincount(text, minlength=len(learned))
            code = (np.arange(len(learned)) + (learned << 15)).astype(np.uint16)[text]
            del text, table  # a block's arrays are large: each goes as soon as it has served
            before, route = np.roll(tokens, 1), tokens
            if len(heavy):
                place = np.minimum(np.searchsorted(heavy, tokens), len(heavy) - 1)
                split, route = heavy[place] == tokens, tokens.copy()
                route[split] = mix(tokens[split] + mix(before[split]) % ways[place[split]])
                del place, split
            order = np.lexsort((before, route))
            before, code = before[order], code[order]
            tokens, route = (tokens[order], route[order]) if len(heavy) else [tokens[order]] * 2
            del order
            new_word = np.append(True, route[1:] != route[:-1])
            new_pair = new_word | np.append(True, before[1:] != before[:-1])
            word, pair = np.flatnonzero(new_word), np.flatnonzero(new_pair)
            n_before = np.diff(np.append(np.searchsorted(pair, word), len(pair))).astype(np.uint32)
            del new_word, new_pair
            word_at, pair_at = np.append(word, len(tokens)), np.append(pair, len(tokens))
            n_tokens = np.diff(pair_at).astype(np.uint32)
            bucket = ((route[word] >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(int)
            block, rows = (TaskContext.get().partitionId() << 32) + number, []
            home = block % n_buckets  # the bucket that also passes the list of the block's texts on
            for b in np.union1d(bucket, home).tolist():
                w0, w1 = np.searchsorted(bucket, [b, b + 1])
                p0, p1 = np.searchsorted(pair, word_at[[w0, w1]])
                t0, t1 = pair_at[[p0, p1]]
                rows.append((b, block, texts.tobytes() if b == home else None, tokens[word[w0:w1]].tobytes(),
                             n_before[w0:w1].tobytes(), _planes(before[pair[p0:p1]]), n_tokens[p0:p1].tobytes(),
                             code[t0:t1].tobytes()))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                 *[pa.array(c, pa.binary()) for c in columns[2:]]],
                names=["bucket", "block", "texts", "words", "n_before", "before", "n_tokens", "text"])
            del tokens, before, route, code, word, pair, word_at, pair_at, n_before, n_tokens, bucket, rows, columns

    return deal


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's group of equal keys, and a row of each group."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    number = np.empty(len(order), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return number, order[new]


def _count(n_learned: int, shares: np.ndarray, unknown: float, heavy: dict[int, int]):
    """What the bigrams of one bucket add to texts and contexts."""
    def probability(n):
        share = shares[np.minimum(n, DISCOUNTED + 1).astype(int) - 1]
        return np.where(n > 0, n * share / max(n_learned, 1), unknown)

    def count(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
        word = np.concatenate([np.repeat(w, n) for w, n in zip(read("words", np.uint64), read("n_before", np.uint32))])
        before = np.concatenate([_from_planes(x.as_buffer()) for x in table.column("before")])
        n_tokens, codes = read("n_tokens", np.uint32), read("text", np.uint16)
        ends = np.cumsum([0, *map(len, n_tokens)])
        own = np.zeros(len(word), np.uint32)
        for a, b, n, code in zip(ends[:-1], ends[1:], n_tokens, codes):
            own[a:b] = np.bincount(np.repeat(np.arange(b - a), n), code >> 15, b - a)
        of_word, first = _groups(word)
        n_word = np.bincount(of_word, own, len(first))
        for k in np.flatnonzero(np.isin(word[first], np.array(list(heavy), np.uint64))):
            n_word[k] = heavy[int(word[first[k]])]  # its other bigrams are in other buckets
        del word  # its number stands for it from here on
        of_pair, pairs = _groups(before, of_word)
        n_pair = np.bincount(of_pair, own, len(pairs))
        del own

        partials, missed = [], []  # sums per text, and bigrams that no training text has
        for block, a, b, n, code in zip(table.column("block").to_pylist(), ends[:-1], ends[1:], n_tokens, codes):
            entry, text = np.repeat(np.arange(a, b), n), code & 0x7FFF
            present = np.zeros(TEXTS_PER_BLOCK, bool)
            present[text] = True
            found = np.flatnonzero(present)
            place = (np.cumsum(present) - 1)[text]
            token, follow = n_word[of_word[entry]], n_pair[of_pair[entry]]
            total = lambda values: np.bincount(place, values, len(found))
            partial = np.zeros(len(found), _PARTIAL)
            partial["text"], partial["known"] = found, total(token > 0)
            partial["base"] = total(np.log10(token + 0.1))
            partial["score"] = total(np.log10(np.where(follow > 0, follow, probability(token)))
                                     - np.log10(np.maximum(token, 1)))
            for r in _RANKS:
                partial["n"][:, r - 1] = total(follow == r if r <= DISCOUNTED else follow > DISCOUNTED)
            partials.append(partial.tobytes())
            new = np.flatnonzero(follow == 0)
            missed.append(pa.table({"block": np.full(len(new), block), "text": text[new].astype(np.int32),
                                    "before": before[entry[new]].view(np.int64)}))
        by_text = pa.table({"block": table.column("block"), "texts": table.column("texts"),
                            "partial": pa.array(partials, pa.binary())})

        # Contexts: how many words followed how often, and the mass that these have without context.
        seen = pairs[n_pair > 0]
        n, of_context, context = n_pair[n_pair > 0], *_groups(before[seen])
        total = lambda values: np.bincount(of_context, values, len(context))
        contexts = pa.table({
            "before": before[seen[context]].view(np.int64), **{f"n{r}": total(n == r).astype(np.int32) for r in _RANKS},
            "more": total(np.where(n > DISCOUNTED + 1, n, 0)).astype(np.int64),
            "mass": total(probability(n_word[of_word[seen]])).astype(float)})
        names = [x.split()[0] for x in _COUNTED.split(", ")]
        whole = pa.concat_tables([by_text, *missed, contexts], promote_options="default")
        pa.default_memory_pool().release_unused()
        return whole.select(names)

    return count


def _add_up(table: pa.Table) -> pa.Table:
    """One row per text of a block, from what the buckets return for it."""
    texts = np.frombuffer(b"".join(x for x in table.column("texts").to_pylist() if x), _TEXT)
    sums = {name: np.zeros((len(texts), *_PARTIAL[name].shape)) for name in _PARTIAL.names[1:]}
    for part in (np.frombuffer(x, _PARTIAL) for x in table.column("partial").to_pylist()):
        for name, total in sums.items():
            total[part["text"]] += part[name]
    return pa.table({
        "block": pa.repeat(table.column("block")[0], len(texts)), "text": np.arange(len(texts), dtype=np.int32),
        "doc_id": pa.array(texts["doc_id"], mask=texts["missing"]), "learned": texts["learned"],
        "n_tokens": texts["n_tokens"].astype(np.int64), "n_known": sums["known"].astype(np.int64),
        "base": sums["base"], "score": sums["score"],
        "n": pa.FixedSizeListArray.from_arrays(sums["n"].ravel(), DISCOUNTED + 1).cast(pa.list_(pa.float64()))})


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, learned) under a model of those with ``learned`` true.

    Tokens are the runs without ASCII white space, A-Z lower-cased, and an end after each text; a missing
    text is empty and has the end alone. Returns doc_id, learned, n_tokens, n_known (tokens that training
    texts hold), train_tokens, score (log10 probability of the text) and base_score, that of a model of
    single words which adds 0.1 to every count. Each row is scored by itself, also where ids repeat or are
    missing; a row whose ``learned`` is missing is not learned from. Without training texts every token
    is the unknown word, which is then certain. Other columns are left out.
    """
    spark = docs.sparkSession
    root = new_work_dir(spark, "katz")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce("learned", F.lit(False)).alias("learned"))

    docs.select("text", "learned").mapInArrow(_count_words, "word long, n long, n_all long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("n_all").alias("n_all")).write.parquet(f"{root}/words")
    words = spark.read.schema("word long, n long, n_all long").parquet(f"{root}/words")
    ranks = [F.count_if(F.col("n") == r) for r in _RANKS]
    total, n_learned, n_words, *counts = (x or 0 for x in words.agg(
        F.sum("n_all"), F.sum("n"), F.count_if(F.col("n") > 0), *ranks).first())
    shares = kept_shares(counts)
    freed = np.array(counts[:DISCOUNTED]) * np.arange(1, DISCOUNTED + 1)
    unknown = (float(freed @ (1 - shares[:-1])) + (n_learned - int(freed.sum())) * (1 - KEPT)) / n_learned \
        if n_learned else 1.0
    n_buckets = total // BUCKET_TOKENS + 1
    # At most four words per bucket are as frequent as this.
    heavy = {r.word % 2**64: r for r in words.where(F.col("n_all") > BUCKET_TOKENS // 4).collect()}
    spread = {word: 4 * r.n_all // BUCKET_TOKENS + 1 for word, r in heavy.items()}

    postings = docs.mapInArrow(_deal(n_buckets, spread), _POSTINGS)
    postings.groupBy("bucket").applyInArrow(
        _count(n_learned, shares, unknown, {word: r.n for word, r in heavy.items()}), _COUNTED).write.parquet(
        f"{root}/counted")
    counted = spark.read.schema(_COUNTED).parquet(f"{root}/counted")

    contexts = counted.where("before IS NOT NULL AND text IS NULL")
    kept = kept_shares([x or 0 for x in contexts.agg(*[F.sum(f"n{r}") for r in _RANKS]).first()])
    left = sum((F.col(f"n{r}") * float(r * (1 - kept[r - 1])) for r in _RANKS), F.col("more") * (1 - KEPT))
    weights = contexts.select("before", left.alias("left"), "mass").groupBy("before").agg(
        (F.log10(F.sum("left")) - F.log10(1 - F.sum("mass"))).alias("weight"))
    missed = counted.where("text IS NOT NULL").select("block", "text", "before").join(
        weights, "before").groupBy("block", "text").agg(F.sum("weight").alias("backoff"))
    found = counted.where("partial IS NOT NULL").select("block", "texts", "partial").groupBy("block").applyInArrow(
        _add_up, "block long, text int, doc_id long, learned boolean, n_tokens long, n_known long, base double, "
                 "score double, n array<double>")
    discount = sum((F.get("n", F.lit(k)) * math.log10(share) for k, share in enumerate(kept)), F.lit(0.0))
    return found.join(missed, ["block", "text"], "left").select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(n_learned).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(n_learned + 0.1 * (n_words + 1))).alias("base_score"),
        (F.col("score") + discount + F.coalesce("backoff", F.lit(0.0))).alias("score"))
