"""Token ids of many texts at once.

Natural text repeats its words, so a batch is cut into pieces, each distinct
piece is encoded once, and NumPy puts the ids back in order. Cuts are made only
where the split pattern of a byte-level BPE vocabulary always ends a token:
before a run of white space, around a single line feed, and between a letter
and a punctuation mark. So the ids equal those of encoding every text whole.
A process keeps the ids of the pieces it has met, in arrays and by the pieces'
64-bit hashes, since new texts mostly repeat them.
Texts with white space outside ASCII, and all texts under any other kind of
vocabulary, are encoded whole.

A special token's string inside a text is ordinary text: a document cannot
smuggle an end mark into the stream.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskcast.llm.words import NOT_SPACE, exact_hashes, text_bytes

VOCABULARY = "byte_bpe_50k.json"
# Pieces whose ids a process keeps between batches (about 35 bytes each), and their ids.
MAX_KNOWN_PIECES, MAX_KNOWN_IDS = 1_000_000, 6_000_000
ENCODED_AT_ONCE = 8192
_OTHER_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_SPACE = ~NOT_SPACE
# A word of Latin, Greek or Cyrillic letters, with the space before it: the split pattern leaves it whole.
_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԯ]+$"
# How a byte-level vocabulary spells the bytes of such words: those that are no visible character of
# Latin-1 are characters from 256 on, in order.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SPELLING = np.arange(256, dtype="<u4")
_SPELLING[_HIDDEN] = 256 + np.arange(len(_HIDDEN))
_SPELLING[10] = 10  # stands between words here
_LETTER, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
for _table, _first, _last in ((_LETTER, "A", "Z"), (_LETTER, "a", "z"), (_MARK, "!", "/"),
                              (_MARK, ":", "@"), (_MARK, "[", "`"), (_MARK, "{", "~")):
    _table[ord(_first):ord(_last) + 1] = True


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=4)
def encoder(path: str) -> "Encoder":
    """The encoder of a tokenizer file, loaded once per Python process."""
    return Encoder(path)


class Encoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import json

        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        split = stated.get("pre_tokenizer") or {}
        self.by_piece = (stated["model"]["type"] == "BPE" and not stated.get("normalizer")
                         and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space"))
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        self.forget()

    def forget(self) -> None:
        """Drop the pieces kept between batches."""
        self._place = ()  # sorted hashes of the known pieces, and the number of each
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """The number of each of these distinct pieces among the known ones; new ones are encoded."""
        if len(self._bounds) > MAX_KNOWN_PIECES or len(self._ids) > MAX_KNOWN_IDS:
            self.forget()
        hashes = exact_hashes(pieces)
        order = np.argsort(hashes)
        hashes = hashes[order]
        known, number = self._place or (np.zeros(0, np.uint64), np.zeros(0, np.int32))
        at = np.searchsorted(known, hashes)
        new = (at == len(known)) | (np.append(known, np.uint64(0))[at] != hashes)
        if new.any():
            ids, lengths = self._pieces(pieces.take(pa.array(order[new])))
            number = np.insert(number, at[new], len(known) + np.arange(len(lengths)))
            self._place = np.insert(known, at[new], hashes[new]), number
            self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(lengths))
            self._ids = np.append(self._ids, ids)
            at += np.cumsum(new) - new
        places = np.empty(len(order), np.int64)
        places[order] = number[at]
        return places

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``whole``, for pieces: most are one word, which the model takes as it is, without the search for splits."""
        words = pc.match_substring_regex(pieces, _WORD).to_numpy(zero_copy_only=False)
        joined = np.frombuffer("\n".join(pieces.filter(pa.array(words)).to_pylist()).encode(), np.uint8)
        tokenize = self.tokenizer.model.tokenize
        spelled = _SPELLING[joined].tobytes().decode("utf-32-le").split("\n") if len(joined) else []
        ids = [[x.id for x in tokenize(word)] for word in spelled]
        lengths = np.zeros(len(pieces), np.int64)
        lengths[words] = [len(x) for x in ids]
        others, lengths[~words] = self.whole(pieces.filter(pa.array(~words)).to_pylist())
        own = np.repeat(words, lengths)
        both = np.empty(len(own), np.uint32)
        both[own], both[~own] = list(chain.from_iterable(ids)), others
        return both, lengths

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in one array, number of ids of each text), text by text."""
        parts, lengths = [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
        # The tokenizer's own results take many times the room of the ids.
        for k in range(0, len(texts), ENCODED_AT_ONCE):
            found = self.tokenizer.encode_batch_fast(texts[k:k + ENCODED_AT_ONCE], add_special_tokens=False)
            own = lengths[k:k + len(found)]
            own[:] = [len(x) for x in found]
            ids, at = np.empty(int(own.sum()), dtype=np.uint32), 0
            for encoding, n in zip(found, own.tolist()):
                ids[at:at + n] = encoding.ids
                at += n
            parts.append(ids)
        return np.concatenate(parts), lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in one array, where each text's ids start and the end);
        a missing text has no ids."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        if not self.by_piece:
            ids, lengths = self.whole(texts.to_pylist())
            return ids, np.concatenate([[0], np.cumsum(lengths)])
        odd = pc.match_substring_regex(texts, _OTHER_SPACE).to_numpy(zero_copy_only=False)
        raw, text_at = text_bytes(pc.if_else(pa.array(odd), "", texts) if odd.any() else texts)
        starts = _cuts(raw, text_at)
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(starts),
            [None, pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(raw)])
        coded = pieces.dictionary_encode()
        places = self._places(coded.dictionary.cast(pa.large_string()))[coded.indices.to_numpy()]
        ids, per_piece = gather(self._ids, self._bounds, places)
        bounds = np.concatenate([[0], np.cumsum(per_piece)])[np.searchsorted(starts, text_at)]
        if odd.any():
            ids, bounds = self._with_odd(texts, odd, ids, bounds)
        return ids, bounds

    def _with_odd(self, texts, odd, ids, bounds):
        own, lengths = self.whole(texts.filter(pa.array(odd)).to_pylist())
        own_at = np.concatenate([[0], np.cumsum(lengths)])
        starts, sizes = bounds[:-1].copy(), np.diff(bounds)
        starts[odd], sizes[odd] = own_at[:-1] + len(ids), lengths
        both = np.concatenate([ids, own])
        index = ranges(starts, sizes)
        return both[index], np.concatenate([[0], np.cumsum(sizes)])


def _cuts(raw: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    """Where pieces start in the bytes of texts that start at ``text_at``."""
    if not len(raw):
        return np.zeros(0, np.int64)
    space = _SPACE[raw]
    cut = np.ones(len(raw), dtype=bool)
    cut[1:] = (space[1:] & ~space[:-1]) | (_MARK[raw[1:]] & _LETTER[raw[:-1]])
    lone = np.zeros(len(raw), dtype=bool)  # a line feed with no white space on either side
    lone[1:-1] = (raw[1:-1] == 10) & ~space[:-2] & ~space[2:]
    cut[1:] |= lone[:-1]
    cut[text_at[:-1][text_at[:-1] < len(raw)]] = True
    return np.flatnonzero(cut)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... (size numbers) of every range, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def gather(values: np.ndarray, bounds: np.ndarray, order: np.ndarray):
    """The runs ``values[bounds[i]:bounds[i + 1]]`` for each i of ``order``, one after
    the other, and their lengths."""
    sizes = np.diff(bounds)[order]
    return values[ranges(bounds[order], sizes)], sizes
