"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model over four characters.
Four 16-bit characters fill one 64-bit number, which an odd multiplier mixes
into a hash without collisions.  Hashes are kept sorted, with the languages'
log-probabilities beside them, and found through an index over their first
bits.  A text belongs to the language with the lowest cross-entropy per
character; one that no model explains about as well as its own held-back
texts is rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamelake.llm.tokens import text_column, text_slices

ORDER = 4
SLICE = 1 << 19         # bytes of text scored at once; each takes some 100 bytes of memory meanwhile
SAMPLE_DOCS = 4_000     # labelled documents a language's model is fitted on, about
HOLD_BACK = 8           # every 8th of them calibrates the rejection instead
SPREAD = 3.0            # a text is rejected beyond this many times the held-back texts' largest usual distance,
LEAST_SPREAD = 1.0      # and never within this many nats per character
SCORE_CHARS = 40        # characters of evidence that a score counts at most
UNKNOWN = "und"
MIX = np.uint64(0x9E3779B97F4A7C15)
INDEX_BITS = 20
LETTERS = "(?s).*\\p{L}.*"


def characters(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed four-character strings of all texts, one per scored character.

    Letters are lower-cased and keep their marks, anything between them is one blank, and a text
    starts after blanks.  Returns the strings, the offsets that delimit each
    text, and which texts have a letter.
    """
    pad = "\0" * (ORDER - 1)
    joined = pad + pad.join(pc.utf8_lower(texts).to_pylist()) if len(texts) else ""
    code = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    kind = letter_kinds(code)
    letter = kind > 0
    blank = ~letter
    keep = letter | (code == 0)
    keep[1:] |= letter[:-1]  # the first blank after a letter
    ends = np.flatnonzero(code == 0)[::ORDER - 1] if len(texts) else np.zeros(0, np.int64)
    # Nulls within a text would look like its end; they are rare, so such slices go text by text.
    if int((code == 0).sum()) != len(texts) * (ORDER - 1):
        parts = [characters(pa.array([t.as_py().replace("\0", " ")])) for t in texts]
        return (np.concatenate([p[0] for p in parts]), np.cumsum([0, *(len(p[0]) for p in parts)]),
                np.concatenate([p[2] for p in parts]))
    symbol = np.where(blank, 0, np.minimum(code, 0xFFFF)).astype(np.uint64)[keep]
    packed = symbol.copy()
    for back in range(1, ORDER):
        packed[back:] |= symbol[:-back] << np.uint64(16 * back)
    place = np.append(0, np.cumsum(keep))
    scored = np.ones(len(symbol), bool)
    scored[(place[ends][:, None] + np.arange(ORDER - 1)).ravel()] = False
    offsets = np.append(0, np.cumsum(scored))[np.append(place[ends], len(symbol))]
    letters = np.maximum.reduceat(kind, ends) == 2 if len(ends) else np.zeros(0, bool)
    return packed[scored], offsets, letters


def letter_kinds(code: np.ndarray) -> np.ndarray:
    """2 for letters, 1 for marks written on them, such as vowel signs and accents, and 0
    for other code points; each one is looked up once."""
    small = np.minimum(code, 0x110000 - 1)
    seen = np.zeros(0x110000, bool)
    seen[small] = True
    table = np.zeros(0x110000, np.uint8)
    used = np.flatnonzero(seen)
    table[used] = [2 if chr(c).isalpha() else unicodedata.category(chr(c)).startswith("M") for c in used.tolist()]
    return table[small]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """One language's model, from its four-character strings and their counts."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER, 0, -1):
            context, where = np.unique(strings >> np.uint64(16), return_inverse=True)
            total = np.bincount(where, counts)
            once, twice = int((counts == 1).sum()), int((counts == 2).sum())
            discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
            own = np.maximum(counts - discount, 0) / total[where]
            rest = discount * np.bincount(where) / total
            self.levels.append((strings, own, context, rest))
            # Lower orders count in how many different strings a shorter one ends.
            strings, counts = np.unique(strings & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)

    def probability(self, strings: np.ndarray) -> np.ndarray:
        """Of each string's last character after those before it."""
        out = np.full(len(strings), 1 / 0x10000)
        for order, (known, own, context, rest) in enumerate(reversed(self.levels), 1):
            part = strings & np.uint64((1 << 16 * order) - 1)
            at, has = _find(context, part >> np.uint64(16))
            out = np.where(has, rest[at] * out, out)
            at, has = _find(known, part)
            out += np.where(has, own[at], 0)
        return out


class LanguageModels:
    def __init__(self, strings: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``strings``: by language, its different strings (sorted) and their counts."""
        self.names = sorted(strings)
        self.models = [KneserNey(*strings[name]) for name in self.names]
        every = np.unique(np.concatenate([strings[n][0] for n in self.names])) if self.names else np.zeros(0, np.uint64)
        mixed = every * MIX
        order = np.argsort(mixed)
        self.hashes = mixed[order]
        self.logs = self._logs(every[order])
        self.index = np.searchsorted(self.hashes >> np.uint64(64 - INDEX_BITS), np.arange((1 << INDEX_BITS) + 1)).astype(np.int32)
        self.limits = np.full((len(self.names), 2), np.inf)

    def _logs(self, strings: np.ndarray) -> np.ndarray:
        logs = np.zeros((len(strings), len(self.models)), np.float32)
        for i, model in enumerate(self.models):
            logs[:, i] = np.log(model.probability(strings))
        return logs

    def look_up(self, strings: np.ndarray) -> np.ndarray:
        """Log-probabilities of the strings, a column per language."""
        wanted = strings * MIX
        bucket = wanted >> np.uint64(64 - INDEX_BITS)
        at, end = self.index[bucket], self.index[bucket + np.uint64(1)]
        at = np.minimum(at, len(self.hashes) - 1)
        behind = np.flatnonzero((self.hashes[at] < wanted) & (at + 1 < end))
        while len(behind):
            at[behind] += 1
            behind = behind[(self.hashes[at[behind]] < wanted[behind]) & (at[behind] + 1 < end[behind])]
        out = self.logs[at]
        new = np.flatnonzero(self.hashes[at] != wanted)
        if len(new):
            different, which = np.unique(strings[new], return_inverse=True)
            out[new] = self._logs(different)[which]
        return out

    def entropies(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy per character and language, characters, and whether there is a letter."""
        strings, offsets, letters = characters(texts)
        sizes = np.diff(offsets)
        out = np.zeros((len(texts), len(self.names)))
        filled = np.flatnonzero(sizes)
        if len(filled) and self.names:
            out[filled] = -np.add.reduceat(self.look_up(strings), offsets[filled], axis=0, dtype=np.float64) / sizes[filled][:, None]
        return out, sizes, letters

    def calibrate(self, best: np.ndarray, entropy: np.ndarray, sizes: np.ndarray) -> None:
        """Set each language's limits from the entropies of its own held-back texts,
        or of all where these are few."""
        for i in range(len(self.names)):
            own = best == i if (best == i).sum() >= 20 else np.ones(len(best), bool)
            if len(best):
                usual = np.median(entropy[own])
                away = (entropy[own] - usual) * np.sqrt(np.minimum(sizes[own], SCORE_CHARS) / SCORE_CHARS)
                self.limits[i] = usual, max(SPREAD * np.quantile(away, 0.995), LEAST_SPREAD)


def _sample(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """About so many rows of each language, chosen by a hash of the id and text length."""
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    chance = F.lit(0.0)
    for lang, count in sizes.items():
        chance = F.when(F.col("lang") == lang, F.lit(docs_per_language / count)).otherwise(chance)
    return labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20) < chance)


def train(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS) -> LanguageModels:
    """Fit a model per language to rows of (doc_id, text, lang).

    Takes a sample of ``docs_per_language`` rows per language, whole texts.
    Rows without text or language teach nothing.
    """
    rows = _sample(labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
                   .where("text is not null and lang is not null"), docs_per_language)
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(HOLD_BACK)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).to_numpy(zero_copy_only=False)
            for lang in set(langs):
                own = text_column(batch).filter(pa.array(langs == lang))
                for _, part in text_slices(own, SLICE):
                    strings, counts = np.unique(characters(part)[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(strings), pa.string()),
                                                      "string": pa.array(strings.view(np.int64)), "n": pa.array(counts)})

    counted = (rows.where(~held).select("text", "lang").mapInArrow(count, "lang string, string long, n long")
               .groupBy("lang", "string").agg(F.sum("n").alias("n")).toPandas())
    strings = {}
    for lang, own in counted.groupby("lang"):
        keys = own["string"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        strings[lang] = keys[order], own["n"].to_numpy()[order]
    models = LanguageModels(strings)
    if strings:
        seen = identify(rows.where(held), models).where("entropy is not null").select("lang", "lang_pred", "entropy", "characters").toPandas()
        seen = seen[seen["lang"] == seen["lang_pred"]]
        models.calibrate(np.array([models.names.index(x) for x in seen["lang_pred"]], int),
                         seen["entropy"].to_numpy(), seen["characters"].to_numpy())
    return models


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add lang_pred, score (0 to 1), entropy, characters and rejected.

    A text that is null or has no letter is ``und`` with score 0, and rejected.
    Without any model every text is.  Columns of the five names are replaced.
    """
    added = "lang_pred string, score double, entropy double, characters long, rejected boolean"
    docs = docs.drop("lang_pred", "score", "entropy", "characters", "rejected")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(text_column(batch), SLICE):
                part = batch.slice(row, len(texts))
                entropy, sizes, letters = models.entropies(texts)
                known = letters & bool(models.names)
                best = entropy.argmin(1) if models.names else np.zeros(len(texts), int)
                low = entropy.min(1, initial=np.inf)
                weight = np.exp((np.where(known, low, 0)[:, None] - entropy) * np.minimum(sizes, SCORE_CHARS)[:, None]).sum(1)
                usual, spread = models.limits[best].T if models.names else np.full((2, len(texts)), np.inf)
                far = np.where(np.isinf(usual), False, (low - usual) * np.sqrt(np.minimum(sizes, SCORE_CHARS) / SCORE_CHARS) > spread)
                names = np.array([*models.names, UNKNOWN], object)
                columns = dict(zip(part.schema.names, part.columns)) | {
                    "lang_pred": pa.array(names[np.where(known, best, len(models.names))], pa.string()),
                    "score": pa.array(np.where(known, 1 / np.maximum(weight, 1), 0.0)),
                    "entropy": pa.array(np.where(known, low, 0), mask=~known), "characters": pa.array(sizes),
                    "rejected": pa.array(~known | far)}
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(predict, StructType(docs.schema.fields + StructType.fromDDL(added).fields))


def held_out() -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
