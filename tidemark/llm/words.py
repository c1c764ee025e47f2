"""Words of many texts at once: runs of digits, ASCII letters in lower case and anything beyond ASCII."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split at once inside a task.
SLICE_BYTES = 4 << 20
_SPACE = 32
# ASCII letters become lower case; all other ASCII but digits separates words.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else _SPACE for c in range(256))


class Words(NamedTuple):
    """The distinct words of some texts, which of them stands at each place, and how many places each text has."""

    distinct: pa.Array
    which: np.ndarray
    counts: np.ndarray

    def left(self) -> np.ndarray:
        """For each place, how many words its text has from there on."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(self.which))


def split_words(texts: pa.Array) -> Words:
    """Split string ``texts``; a null has no words."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = bytes(memoryview(texts.buffers()[2] or b"")[ends[0] : ends[-1]]).translate(_TO_WORDS)
    ends = ends - ends[0]
    letters = np.frombuffer(raw, np.uint8)
    inside = letters != _SPACE
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = ends[:-1][ends[:-1] < len(letters)]
    begins[firsts] = inside[firsts]
    upto = np.concatenate(([0], np.cumsum(begins, dtype=np.int32)))
    packed = np.concatenate(([0], np.cumsum(inside, dtype=np.int32)))
    starts = np.append(packed[np.flatnonzero(begins)], packed[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(letters[inside])])
    words = words.dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), np.diff(upto[ends]).astype(np.int64))
