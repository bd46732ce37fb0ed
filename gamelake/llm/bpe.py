"""Byte-pair encoding as a streaming transducer, and decoding.

Merges apply in the order of the merge list.  Whether a token stays as it is
can only depend on what follows through chains of earlier merges, so the list
itself says how many characters of lookahead settle a token.  The transducer
holds no more than a few times that many and passes tokens on once settled, so
a word of any length takes constant memory.

Where a tokenizer drops white space, each different word of a slice of text is
encoded once.  Words of Latin letters, nearly all in most corpora, are merged
side by side as one numpy array.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.tokens import text_bytes, text_column, text_slices

SLICE = 1 << 21            # characters of text handled at once
LONG_WORD = 1 << 14        # characters normalised and split at once within a word
REMEMBERED = 50_000        # words that are not plain, kept by a Python worker
NEVER = 1 << 60            # rank of pairs that never merge
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
# Bytes that print stand for themselves in byte-level tokens, the others for characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: chr(b) for b in _PRINTED} | {b: chr(256 + n) for n, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}


class MergeList:
    """The merges of a tokenizer's model over ids of symbols."""

    def __init__(self, model: dict):
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.inner = {c: i for c, i in vocabulary.items() if len(c) == 1}
        self.final = {c: vocabulary[c + suffix] for c in self.inner if c + suffix in vocabulary}
        self.rank = {(vocabulary[a], vocabulary[b]): n for n, (a, b) in enumerate(pairs)}
        self.made = [vocabulary[a + b] for a, b in pairs]
        self.length = {i: len(t.removesuffix(suffix) if suffix else t) for t, i in vocabulary.items()}
        self.lookahead = self._lookahead()
        keys = np.array([(a << 32) + b for a, b in self.rank], np.int64)
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], NEVER)
        self.order = np.append(self.order, NEVER)

    def _lookahead(self) -> int:
        """How many characters from its start on settle any token.

        The end of a token is undone only by a merge of it, or of a part that
        it ends with, with what follows, before that part is taken up.  What
        follows must itself last until then, which may depend on what comes
        after it in turn.
        """
        parts: dict[int, tuple[int, int]] = {}
        merges: dict[int, tuple[list[int], list[int]]] = {}  # per left part: ranks, furthest reach so far

        def reach(token: int, before: int) -> int:
            furthest = 0
            while True:
                ranks, reaches = merges.get(token, ((), ()))
                at = bisect_left(ranks, before)
                furthest = max(furthest, reaches[at - 1] if at else 0)
                if token not in parts:
                    return furthest
                token, rank = parts[token]
                before = min(before, rank)

        symbols = {*self.inner.values(), *self.final.values()}
        for (left, right), rank in self.rank.items():
            ranks, reaches = merges.setdefault(left, ([], []))
            found = self.length[right] + reach(right, rank)
            ranks.append(rank)
            reaches.append(max(found, reaches[-1] if reaches else 0))
            if self.made[rank] in parts or any(t not in symbols and t not in parts for t in (left, right)):
                raise ValueError("the lookahead is bounded only where each token is made once, and before it merges")
            parts[self.made[rank]] = right, rank
        return max((self.length[t] + reach(t, NEVER) for t in [*parts, *self.inner.values()]), default=1)

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge a run of symbols: always the earliest pair of the list, the leftmost first."""
        rank, made = self.rank.get, self.made
        ranks = [rank(pair, NEVER) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            i = ranks.index(best)
            symbols[i:i + 2] = [made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), NEVER)
        return symbols

    def word(self, word: str) -> list[int]:
        """Tokens of a word that is known whole."""
        if len(word) > 4 * self.lookahead:
            return list(self.stream([word]))
        return self.merge([i for i in [*map(self.inner.get, word[:-1]), self.final.get(word[-1])] if i is not None])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 32) + right
        at = np.searchsorted(self.keys, pairs)
        return np.where(self.keys[at] == pairs, self.order[at], NEVER)

    def words(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many words at once, and their number in each word.

        Every round merges one pair in each word that still has one.
        """
        made = np.array(self.made, np.int64)
        sizes = np.diff(np.append(starts, len(symbols)))
        owner = np.repeat(np.arange(len(starts)), sizes)
        ranks = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(begins, len(owner)))
            best = np.repeat(np.minimum.reduceat(ranks, begins), sizes)
            merging = best < NEVER
            done.append((owner[~merging], symbols[~merging]))
            symbols, owner, ranks, best = symbols[merging], owner[merging], ranks[merging], best[merging]
            at = np.flatnonzero(ranks == best)
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])] if len(at) else at
            symbols[at] = made[ranks[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))
            symbols, owner, ranks = symbols[kept], owner[kept], ranks[kept]
            ranks[at] = NEVER
            for left in (at[at > 0] - 1, at[at < len(symbols) - 1]):
                left = left[owner[left] == owner[left + 1]]
                ranks[left] = self._ranks(symbols[left], symbols[left + 1])
        owner = np.concatenate([o for o, _ in done]) if done else owner
        tokens = np.concatenate([t for _, t in done]) if done else symbols
        return tokens[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(starts))

    def stream(self, parts: Iterable[str]) -> Iterator[int]:
        """Tokens of a word that arrives in parts, each as soon as it is settled."""
        held = ""
        for part in parts:
            for at in range(0, len(part), 2 * self.lookahead):
                held += part[at:at + 2 * self.lookahead]
                if len(held) <= 2 * self.lookahead:
                    continue
                start = 0
                for token in self.merge([self.inner[c] for c in held]):
                    if start + self.lookahead >= len(held):
                        break
                    yield token
                    start += self.length[token]
                held = held[start:]
        if held:
            yield from self.merge([*(self.inner[c] for c in held[:-1]), self.final[held[-1]]])


def _inert(c: str) -> bool:
    """Whether a character neither composes with others nor changes its class in normalisation."""
    return unicodedata.category(c)[0] in "LNPS" and not "ᄀ" <= c <= "ᇿ" and c != "İ"


def _runs_on(a: str, b: str) -> bool:
    """Whether two neighbours stand in one run of letters or of signs."""
    kinds = [unicodedata.category(c)[0].translate({80: "S"}) for c in (a, b)]
    return kinds[0] == kinds[1] != "N"


class Transducer:
    """Text to ids and back, for one tokenizer file."""

    def __init__(self, path: str, long_word: int = LONG_WORD):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        if model["model"]["type"] != "BPE":
            raise ValueError(f"{path} holds no byte-pair encoding")
        self.merges = MergeList(model["model"])
        self.long_word = long_word
        added = self.tokenizer.get_added_tokens_decoder()
        if any(t.lstrip or t.rstrip or t.single_word for t in added.values()):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        self.added = {t.content: i for i, t in added.items()}
        self.split_added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        probe = ["Ab,", "'s", "1b's", "--", "c"]
        self.by_words = self._split("\n" + " \t".join(probe) + " ") == [p for word in probe for p in self._split(word)]
        self.known: dict[str, list[int]] = {}
        self.plain = self._plain()
        self.joined = self.tokenizer.decoder is None
        self.pieces = self._pieces()

    @classmethod
    def of(cls, path: str) -> Transducer:
        """The Python worker's own, which outlives its tasks."""
        held = sys.modules.setdefault("_corpus_transducers", SimpleNamespace(by_path={})).by_path
        if path not in held:
            held[path] = cls(path)
        return held[path]

    def _split(self, text: str) -> list[str]:
        """The normalised words of a text, in the model's symbols."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _long(self, text: str) -> Iterator[tuple[int, str]]:
        """The words of a text without white space, taken in by bounded parts:
        a number for each word and a part of it.

        A part ends between two characters that normalisation leaves apart,
        away from apostrophes, which may begin a word of their own.
        """
        first = number = 0
        while first < len(text):
            last = min(first + self.long_word, len(text))
            while last < len(text) and not (_inert(text[last - 1]) and _inert(text[last]) and "'" not in text[last - 3:last + 1]):
                last += 1
            for word in self._split(text[first:last]):
                yield number, word
                number += 1
            number -= last < len(text) and _runs_on(text[last - 1], text[last])
            first = last

    def _encode_alone(self, text: str) -> Iterator[int]:
        """Ids of a text that may hold added tokens."""
        first = 0
        for found in chain(self.split_added.finditer(text), [None]):
            part = text[first:found.start() if found else len(text)]
            if self.by_words and len(part) > self.long_word:
                for _, word in groupby(self._long(part), key=itemgetter(0)):
                    yield from self.merges.stream(part for _, part in word)
            else:
                yield from chain.from_iterable(map(self.merges.word, self._split(part)))
            if found:
                yield self.added[found[0]]
                first = found.end()

    def _plain(self) -> str | None:
        """A pattern of words that are split as one run of small letters and perhaps a stop."""
        letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(0x250))))
        expected = ["".join(BYTE_NAMES[b] for b in c.lower().encode()) for c in letters]
        if not self.by_words or self._split(" ".join(letters)) != expected or self._split("ab. ab,") != ["ab", ".", "ab", ","]:
            return None
        names = [BYTE_NAMES[b] for b in range(256)]
        self.inner_bytes, self.final_bytes = (np.array([of.get(n, 0) for n in names], np.int64) for of in (self.merges.inner, self.merges.final))
        return f"^ ?[{LETTERS}]{{1,64}}[.,]?$"

    def _plain_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words in a row, and how many each has."""
        raw, offsets = text_bytes(pc.utf8_lower(words))
        owner = np.repeat(np.arange(len(words)), np.diff(offsets))[raw != 32]
        raw = raw[raw != 32]
        cut = np.append(True, owner[1:] != owner[:-1]) | (raw == 46) | (raw == 44)
        last = np.append(cut[1:], True)
        starts = np.flatnonzero(cut)
        tokens, sizes = self.merges.words(np.where(last, self.final_bytes[raw], self.inner_bytes[raw]), starts)
        return tokens, np.bincount(owner[starts], sizes, len(words)).astype(np.int64)

    def _other_word(self, word: str) -> list[int]:
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = list(self._encode_alone(word))
        return self.known[word]

    def _words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word."""
        plain = pc.match_substring_regex(words, self.plain) if self.plain else pa.array(np.zeros(len(words), bool))
        other = [self._other_word(w.lstrip(" ")) for w in words.filter(pc.invert(plain)).to_pylist()]
        ids, sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(other) < len(words):
            ids, sizes = self._plain_words(words.filter(plain))
        ends = np.cumsum(np.concatenate([[0], sizes, [len(i) for i in other]])).astype(np.int32)
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(other), np.int64)]).astype(np.uint32)
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.empty(len(words), np.int64)
        place[np.append(np.flatnonzero(plain), np.flatnonzero(~plain))] = np.arange(len(words))
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)).take(pa.array(place))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets that delimit each text."""
        if not self.by_words:
            ids = [list(self._encode_alone(text)) for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum([0, *map(len, ids)])
        raw, offsets = text_bytes(texts)
        raw = np.where((raw == 10) | (raw == 9) | (raw == 13), np.uint8(32), raw)
        cut = raw == 32
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw)).astype(np.int32)),
                                            pa.py_buffer(raw)).dictionary_encode()
        taken = self._words(words.dictionary).take(words.indices)
        sizes = np.append(0, np.cumsum(taken.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64))
        return taken.flatten().to_numpy(), sizes[np.searchsorted(starts, offsets)]

    def _pieces(self) -> pa.BinaryArray:
        """What each id adds to a text: its bytes, or its token after a blank
        for tokenizers that name no decoder."""
        names = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        tokens = [names.get(i, "") for i in range(max(names) + 1)]
        if self.joined:
            return pa.array([b" " + t.encode() for t in tokens], pa.binary())
        byte = {name: b for b, name in BYTE_NAMES.items()}
        return pa.array([bytes(byte[c] for c in t) if all(c in byte for c in t) and t not in self.added else t.encode() for t in tokens], pa.binary())

    def decode(self, parts: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of ids that arrive in parts.  Between parts only the bytes
        of an unfinished character are kept; bytes that form none become U+FFFD."""
        text, begun = codecs.getincrementaldecoder("utf-8")("replace"), False
        for ids in parts:
            taken, _ = text_bytes(self.pieces.take(pa.array(ids)))
            data = taken.tobytes()
            yield text.decode(data[1:] if self.joined and not begun else data)
            begun |= len(ids) > 0
        yield text.decode(b"", final=True)


def _text_parts(text: str) -> Iterator[str]:
    """A long text in parts that end before white space."""
    first = 0
    blank = re.compile(r"[ \n\t\r]")
    while first < len(text):
        found = blank.search(text, first + SLICE)
        last = found.start() if found else len(text)
        yield text[first:last]
        first = last


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of every text.

    A null text counts as empty, a null doc_id and repeated rows stay, and
    columns besides doc_id and text are not looked at.  No special tokens are
    added; their strings in a text become their ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Transducer.of(tokenizer)
        for batch in batches:
            for first, texts in text_slices(text_column(batch), SLICE):
                if len(texts) == 1 and coder.by_words and pc.binary_length(texts[0]).as_py() > 2 * SLICE:
                    ids = np.concatenate([coder.encode(pa.array([part]))[0] for part in _text_parts(texts[0].as_py())])
                    offsets = np.array([0, len(ids)])
                else:
                    ids, offsets = coder.encode(texts)
                data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(first, len(texts)), "n_tokens": pa.array(np.diff(offsets)),
                    "ids": pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((4 * offsets).astype(np.int32)), data])})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds to doc_id, n_tokens and ids the ``text`` that the ids stand for, as
    the tokenizer's decoder gives it with special tokens kept."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Transducer.of(tokenizer)
        for batch in batches:
            texts, size, first = [], 0, 0
            for row in range(batch.num_rows):
                ids = np.frombuffer(batch.column(2)[row].as_buffer() or b"", "<u4")
                texts.append("".join(coder.decode(ids[at:at + SLICE] for at in range(0, len(ids), SLICE))))
                size += len(texts[-1])
                if size > SLICE or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, len(texts)).columns, pa.array(texts, pa.string())],
                                                     [*batch.schema.names, "text"])
                    texts, size, first = [], 0, row + 1

    rows = encoded.select(F.col("doc_id").cast("long"), F.col("n_tokens").cast("long"), "ids")
    return rows.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, text string")
