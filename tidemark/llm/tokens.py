"""Token ids of whole texts, with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import ctypes
import functools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

#: Bytes of text that are handled at once inside a task.
SLICE_BYTES = 8 << 20
#: Texts with these are encoded whole: white space that the vocabulary's pattern
#: does not split at, a letter with two-letter lower case, and special tokens.
_WHOLE = "[\\x1c-\\x1fİ]|<\\|"
_PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Lower-case Latin words: one part each, and unchanged by the vocabulary's normalizer.
_PLAIN = "^[a-zß-öø-ɏ]+$"
#: Marks right behind a word are a part of their own, so a space may stand between.
_MARKS = (r"(\p{L})([.,;:!?#$%&*|]+)(\s|$)", r"\1 \2\3")
_LINE_WORDS = 1000


def default_vocabulary() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def give_back_memory() -> None:
    """Return freed memory to the system, as Python workers live on from job to job beside the JVM."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with about ``size`` bytes each, at least one row.

    Freed memory is given back after each range.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield at, to
        give_back_memory()
        at = to


@functools.lru_cache(maxsize=2)
def _load(path: str) -> tuple[Tokenizer, Tokenizer, np.ndarray | None]:
    """The tokenizer, one for plain words, and for vocabularies with word ends which ids end a word."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return tokenizer, tokenizer, None
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for x, i in tokenizer.get_vocab().items() if x.endswith(suffix)]] = True
    plain = Tokenizer.from_file(path)
    plain.normalizer = normalizers.Sequence([])
    plain.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer, plain, ends


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length`` of every span, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _word_ids(words: list[str], tokenizer: Tokenizer, ends: np.ndarray, plain: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every word, concatenated, and how many each word has.

    Many words are encoded as one line; the ids that end a part tell them apart.
    """
    ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), _LINE_WORDS):
        own = words[at : at + _LINE_WORDS]
        line = np.array(tokenizer.encode_batch_fast([" ".join(own)], add_special_tokens=False)[0].ids, np.uint32)
        stops = np.flatnonzero(ends[line]) + 1
        parts = np.ones(len(own), np.int64) if plain else np.array([len(_PRE_TOKENS.findall(unicodedata.normalize("NFC", w))) for w in own])
        if len(stops) == parts.sum():
            sizes.append(np.diff(np.concatenate(([0], stops))[np.cumsum(parts)], prepend=0))
            ids.append(line)
        else:
            each = [x.ids for x in tokenizer.encode_batch_fast(own, add_special_tokens=False)]
            sizes.append(np.array([len(x) for x in each], np.int64))
            ids.append(np.array([i for x in each for i in x], np.uint32))
    return np.concatenate(ids), np.concatenate(sizes)


def _dictionary_ids(words: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of distinct words, and where each word's begin and how many it has."""
    tokenizer, plain_tokenizer, ends = _load(path)
    plain = pc.match_substring_regex(words, _PLAIN).to_numpy(zero_copy_only=False)
    ids, own = _word_ids(words.filter(pa.array(plain)).to_pylist(), plain_tokenizer, ends, True)
    more, rest = _word_ids(words.filter(pa.array(~plain)).to_pylist(), tokenizer, ends, False)
    starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    sizes[plain], sizes[~plain] = own, rest
    starts[plain], starts[~plain] = np.cumsum(own) - own, np.cumsum(rest) - rest + len(ids)
    return np.concatenate((ids, more)), starts, sizes


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``texts``, concatenated, and the number of ids of each; null counts as empty.

    The result equals ``Tokenizer.encode(text, add_special_tokens=False)``. With
    a vocabulary that has word ends, no token crosses white space, so each
    distinct word of the input is encoded only once.
    """
    tokenizer, _, ends = _load(path)
    texts = pc.fill_null(texts, "")
    if ends is None:
        each = [x.ids for x in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.array([i for x in each for i in x], np.uint32), np.array([len(x) for x in each], np.int64)
    whole = pc.match_substring_regex(texts, _WHOLE).to_numpy(zero_copy_only=False)
    lower = pc.utf8_lower(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts)
    split = pc.utf8_split_whitespace(pc.replace_substring_regex(lower, *_MARKS))
    words = split.flatten().dictionary_encode()
    ids, starts, sizes = _dictionary_ids(words.dictionary, path)
    at = words.indices.to_numpy()
    lengths = sizes[at]
    ids = ids[_spread(starts[at], lengths)]
    upto = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum(pc.list_value_length(split).to_numpy())]
    counts = np.diff(upto, prepend=0)
    if whole.any():
        rows = np.flatnonzero(whole)
        own = [np.array(tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32) for i in rows]
        ids = np.insert(ids, np.repeat(upto[rows], [len(x) for x in own]), np.concatenate(own))
        counts[rows] = [len(x) for x in own]
    return ids, counts


def with_end(ids: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents with the id ``end`` after each."""
    return np.insert(ids, np.cumsum(counts), end), counts + 1
