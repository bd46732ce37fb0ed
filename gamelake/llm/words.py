"""Words of whole texts as numpy arrays.

A word is a run of digits, letters a-z (A-Z lower-cased) and characters beyond
ASCII.  In UTF-8 these are classes of single bytes, so words are found without
decoding the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gamelake.llm.tokens import text_bytes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


class Words(NamedTuple):
    raw: np.ndarray      # lower-cased bytes of all texts
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # end byte of each word
    docs: np.ndarray     # per text, its first word; one more entry closes the last

    def values(self) -> pa.StringArray:
        """The words themselves, each followed by the gap to the next."""
        bounds = np.append(np.stack([self.starts, self.ends], 1).ravel(), len(self.raw)).astype(np.int32)
        return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self.raw))


def find_words(texts: pa.StringArray) -> Words:
    raw, offsets = text_bytes(texts)
    raw = _LOWER[raw]
    inside = _IN_WORD[raw]
    before = np.zeros(len(raw) + 1, bool)
    before[1:] = inside
    before[offsets[:-1]] = False
    after = np.zeros(len(raw) + 1, bool)
    after[:-1] = inside
    after[offsets[1:]] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(raw, starts, ends, np.searchsorted(starts, offsets))
