"""Language identification with a string kernel.

Two texts are as similar as the sets of character n-grams (on UTF-8 bytes, A-Z
lower-cased, n from 1 to 4) that occur in them: a blended-spectrum presence
kernel, scaled so that a text's likeness to itself is 1. A bounded sample of
landmark texts stands for the whole kernel matrix (the Nyström method), and one
ridge regression per language is solved on the labelled sample. The scores of a
batch of texts are then one product of its presence matrix with the landmarks,
folded with the regression weights into one matrix.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.llm.batches import slices
from riskcast.llm.words import text_bytes

GRAM_LENGTHS = (1, 2, 3, 4)
N_GRAMS = 1 << 15  # n-grams share so many places
TEXTS_PER_PRODUCT = 256

TRAINING_TEXTS = 3000  # labelled texts in the sample, shared out evenly over the languages
LANDMARKS = 256
RIDGE = 1e-3
UNDETERMINED = "und"
LETTER = r"\p{L}"
# Texts that score less may be in none of the learned languages. Then two traits that texts in any language
# share tell them from garbled ones, from a length on at which they show: most characters are letters, and
# neighbouring parts have words and endings in common. The parts' likeness is 0.27 or more in the languages
# tried, and less than 0.18 between random letters.
LEAST_SCORE = 0.22
TOLD_FROM = 100  # characters
LEAST_LETTERS = 0.6
PART_BYTES = 256
LEAST_LIKENESS = 0.22

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def presence(texts: pa.Array) -> np.ndarray:
    """A row of zeros and ones per text: which n-grams occur in it."""
    raw, bounds = text_bytes(texts)
    found = np.zeros((len(texts), N_GRAMS), dtype=np.uint8)
    flat, values = found.reshape(-1), _LOWER[raw]
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * N_GRAMS, sizes)
    room = np.repeat(bounds[1:], sizes) - np.arange(len(raw))  # bytes left in the text
    code = np.zeros(len(raw), dtype=np.uint32)
    for n in range(1, max(GRAM_LENGTHS) + 1):
        code = code[:len(raw) - n + 1] * np.uint32(0x01000193) + values[n - 1:] + np.uint32(n)
        if n in GRAM_LENGTHS and len(code):
            place = ((code * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)
            inside = room[:len(code)] >= n
            flat[(row[:len(code)] + place)[inside]] = 1
    return found


def _scaled(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, dtype=np.float32), 1))[:, None]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-grams x languages

    def score(self, texts: pa.Array) -> np.ndarray:
        """One score per text and language, about 1 for its own and 0 for the others."""
        return np.concatenate(
            [np.zeros((0, len(self.languages)), np.float32)]
            + [_scaled(presence(texts[k:k + TEXTS_PER_PRODUCT])) @ self.weights
               for k in range(0, len(texts), TEXTS_PER_PRODUCT)])


def train(labelled: DataFrame, training_texts: int = TRAINING_TEXTS,
          landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit a model on a sample of ``labelled`` (text, lang), as even over the languages as
    the table allows. Rows without text or label are left out."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = dict(labelled.groupBy("lang").count().collect())  # one row per language
    if not counts:
        return LanguageModel([], np.zeros((N_GRAMS, 0), np.float32))
    each = max(1, training_texts // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 1.3 * each / n)])
    drawn = F.rand(11)  # by row: copies of one text are not drawn, or left out, all together

    def pack(batches):
        for batch in slices(batches, "text"):
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                bits = np.packbits(presence(part.column("text")), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([x.tobytes() for x in bits], pa.binary())],
                    names=["lang", "bits"])

    # The sample's n-gram bits, 4 kB a text, are all that reaches the driver.
    sample = labelled.where(drawn < F.element_at(share, F.col("lang"))).select("lang", "text").mapInArrow(
        pack, "lang string, bits binary").orderBy(F.xxhash64("bits")).limit(2 * training_texts).toArrow()
    names = np.array(sample.column("lang").to_pylist(), dtype=object)
    bits = np.stack([np.frombuffer(x, np.uint8) for x in sample.column("bits").to_pylist()])
    languages = sorted(set(names))
    rank = np.zeros(len(names), int)
    for lang in languages:
        rank[names == lang] = np.arange((names == lang).sum())
    chosen = np.argsort(rank, kind="stable")[:landmarks]  # the languages take turns

    def grams(rows):
        return _scaled(np.unpackbits(bits[rows], axis=1)).astype(np.float32)

    marks = grams(chosen)
    likeness = np.concatenate([grams(slice(k, k + 512)) @ marks.T for k in range(0, len(names), 512)])
    target = (names[:, None] == np.array(languages, dtype=object)[None, :]).astype(np.float64)
    likeness, own = likeness.astype(np.float64), (marks @ marks.T).astype(np.float64)
    left = likeness.T @ likeness + RIDGE * len(names) * (own + 1e-6 * np.eye(len(own)))
    return LanguageModel(languages, (marks.T @ np.linalg.solve(left, likeness.T @ target)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, replacing columns of these names.

    A text that is missing or has no letter is undetermined, with score 0; so is
    every text under a model that has learned no language. All other columns and
    all rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 128 kB a language
    kept = docs.drop("lang_pred", "score")
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    flag = "_has_letter"

    def predict(batches):
        model = shared.value
        for batch in slices(batches, "text"):
            score = model.score(batch.column("text"))
            known = batch.column(flag).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best = score.argmax(axis=1) if model.languages else np.zeros(batch.num_rows, int)
            names = np.array([*model.languages, UNDETERMINED], dtype=object)
            top = np.where(known, np.clip(score.max(axis=1, initial=0.0), 0.0, 1.0), 0.0)
            columns = [batch.column(k) for k in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                 pa.array(top, pa.float64())], names=schema.names)

    has_letter = F.coalesce(F.col("text").rlike(LETTER), F.lit(False))
    return kept.select("*", has_letter.alias(flag)).mapInArrow(predict, schema)


def own_likeness(text: str) -> float:
    """How alike a text's neighbouring parts are, on average; 1 for a text of less than two parts."""
    raw = text.encode()
    parts = pa.array([raw[k:k + PART_BYTES].decode(errors="ignore")
                      for k in range(0, len(raw) - PART_BYTES + 1, PART_BYTES)], pa.string())
    if len(parts) < 2:
        return 1.0
    total, last = 0.0, None
    for k in range(0, len(parts), TEXTS_PER_PRODUCT):
        found = _scaled(presence(parts[k:k + TEXTS_PER_PRODUCT]))
        found = found if last is None else np.concatenate([last, found])
        total, last = total + float((found[1:] * found[:-1]).sum()), found[-1:]
    return total / (len(parts) - 1)


def _is_language(text: str) -> bool:
    shown = [c for c in text if not c.isspace()]
    letters = sum(unicodedata.category(c)[0] in "LM" for c in shown)  # vowel signs are marks
    return len(text) < TOLD_FROM or (letters >= LEAST_LETTERS * len(shown) and own_likeness(text) >= LEAST_LIKENESS)


def drop_garbled(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (text, ...) without the texts that are in no language: missing ones, those without a letter,
    and those that are like none of the model's languages and lack the traits of any other. Texts in
    languages that the model has not learned stay, and so do texts too short to tell."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        model = shared.value
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            best = model.score(texts).max(axis=1, initial=0)
            kept = [score >= LEAST_SCORE or _is_language(texts[k].as_py())
                    for k, score in enumerate(best.tolist())]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.where(F.col("text").rlike(LETTER)).mapInArrow(keep, docs.schema)
