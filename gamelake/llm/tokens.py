"""Exact tokenizing of whole texts with a cache of words.

Tokenizers that drop white space encode a text as the concatenation of its
words' ids.  Texts repeat most of their words, so each new word is encoded
once and the ids of a text are gathered with numpy.  Texts that may hold a
special token's string are encoded as they are, and so are all texts where the
tokenizer folds or splits them in another way.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20    # text handled at once in a task
CACHED_WORDS = 250_000   # words remembered by a Python worker; later new ones are encoded per slice
TOKENIZER_FILE = "word_bpe_49k.json"

# How a tokenizer must fold and split texts for the way by words.
FOLDS = ["NFC", "Replace", "Lowercase"]
SPLITS = ["Split", "ByteLevel"]
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Lower-cases ASCII letters and turns line ends into blanks.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[10] = 32


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.StringArray:
    """A text column with null as the empty text."""
    column = batch.column(batch.schema.get_field_index(name)).cast(pa.string())
    return pc.fill_null(column, "")


def text_slices(texts: pa.StringArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.StringArray]]:
    """Consecutive slices of about ``limit`` bytes (or one text), each with its first row."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets that delimit each."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, (offsets - offsets[0]).astype(np.int64)


def encodes_words_alone(tokenizer: str) -> bool:
    """Whether the ids of a text are those of its words, by the tokenizer's own description."""
    parts = json.loads(tokenizer)
    folds = (parts["normalizer"] or {}).get("normalizers", [])
    splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [f["type"] for f in folds] != FOLDS or [s["type"] for s in splits] != SPLITS:
        return False
    blanks = folds[1]["pattern"] == {"Regex": r"\s+"} and folds[1]["content"] == " "
    words = splits[0]["pattern"] == {"Regex": SPLIT_PATTERN} and splits[0]["behavior"] == "Removed" and splits[0]["invert"]
    return blanks and words and not splits[1]["add_prefix_space"] and not splits[1]["use_regex"] and not parts["post_processor"]


class WordEncoder:
    """Encodes slices of texts; one per Python worker and tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_words = encodes_words_alone(self.tokenizer.to_str())
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.spans = np.zeros((1 << 14, 2), np.int64)
        self.used = self.kept = 0  # ids in all, and those of remembered words

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The worker's encoder.  Workers outlive tasks, and so does the cache."""
        held = sys.modules.setdefault("_corpus_word_encoders", SimpleNamespace(by_path={}))
        if path not in held.by_path:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            held.by_path[path] = cls(path)
        return held.by_path[path]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets that delimit each text."""
        special = np.full(len(texts), not self.by_words)
        lowered = pc.ascii_lower(texts)  # words are looked up in lower case, where other spellings become special too
        for content in self.specials:
            special |= pc.match_substring(lowered, pc.ascii_lower(pa.scalar(content)).as_py()).to_numpy(zero_copy_only=False)
        if not special.any():
            return self._by_words(texts)
        ids, counts = self._by_words(pc.if_else(pa.array(special), "", texts))
        parts = np.split(ids, counts[1:-1])
        for row in np.flatnonzero(special):
            parts[row] = np.array(self.tokenizer.encode(texts[int(row)].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def _by_words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        given, raw = raw, _FOLD[raw]
        blank = raw == 32
        last = np.ones(len(raw), bool)
        last[:-1] = blank[1:]
        filled = offsets[1:][np.diff(offsets) > 0]
        last[filled - 1] = True
        # A single full stop or comma that ends a word is a word of its own.
        stop = ((raw == 46) | (raw == 44)) & last
        stop[0] = False
        stop[1:] &= (raw[:-1] >= 97) & (raw[:-1] <= 122)
        cut = blank | stop
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        # Some accents join small letters only (as in ǰ), so words with accents of their own keep their capitals.
        accents = np.flatnonzero((given == 0xCC) | (given == 0xCD))
        if len(accents):
            accented = np.zeros(len(starts), bool)
            accented[np.searchsorted(starts, accents, "right") - 1] = True
            raw = np.where(np.repeat(accented, np.diff(starts, append=len(raw))) & ~blank, given, raw)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw)).astype(np.int32)),
                                            pa.py_buffer(raw)).dictionary_encode()
        spans = self._lookup(words.dictionary.to_pylist())[words.indices.to_numpy()]
        sizes = spans[:, 1]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(spans[:, 0] - (ends - sizes), sizes) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(starts, offsets)]

    def _lookup(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word stand in ``self.ids``: start and count."""
        at = np.fromiter((self.known.get(w, -1) for w in words), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        found = self.spans[at]
        if not len(new):
            return found
        if len(self.known) > CACHED_WORDS:
            self.used = self.kept  # the last slice's words give way
        fresh = [words[i] for i in new]
        for first in range(0, len(fresh), 5000):
            part = [w.lstrip(" ") for w in fresh[first:first + 5000]]
            coded = self.tokenizer.encode_batch([" ".join(part)], add_special_tokens=False)[0]
            begins = np.cumsum([0, *(len(w) + 1 for w in part)])
            tokens = np.fromiter((a for a, _ in coded.offsets), np.int64, len(coded.ids))
            bounds = np.searchsorted(tokens, begins)
            while self.used + len(tokens) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used:self.used + len(tokens)] = coded.ids
            found[new[first:first + 5000]] = np.stack([self.used + bounds[:-1], np.diff(bounds)], 1)
            self.used += len(tokens)
        if len(self.known) <= CACHED_WORDS:
            base = len(self.known)
            while base + len(new) > len(self.spans):
                self.spans = np.concatenate([self.spans, np.zeros_like(self.spans)])
            self.spans[base:base + len(new)] = found[new]
            self.known.update(zip(fresh, range(base, base + len(new))))
            self.kept = self.used
        return found


def encode_documents(texts: pa.StringArray, path: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice: its first row, the ids of its texts, each followed by ``end_id``, and their offsets."""
    encoder = WordEncoder.of(path)
    for first, part in text_slices(texts):
        ids, offsets = encoder.encode(part)
        yield first, np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
