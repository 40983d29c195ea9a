"""Token ids of whole texts, for the operators that pack or write them."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

TEXT_BYTES = 2 << 20  # encoded at a time
MARK = "|"
MAX_KNOWN_WORDS = 600_000  # about 25 MB


def read_model(path: str | None = None) -> str:
    """The tokenizer file's content, read once on the driver and sent with the tasks.

    Without a path it is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """``texts`` in parts of at most ``size`` bytes; a longer text is a part of its own."""
    ends, start = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64), 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def give_back_memory() -> None:
    """Return freed memory to the system. Otherwise idle workers keep it, beside those of later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only in glibc
        trim(0)


class KnownWords:
    """The ids of words, each looked up once and then remembered.

    Known words are kept as sorted 128-bit hashes that point into one array of ids, since
    Python objects for them would fill the memory. The words met first, which include the
    frequent ones, stay known. New ones are encoded ``batch_words`` at a time.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], batch_words: int):
        self._encode, self._batch_words = encode, batch_words
        self._ids = np.empty(0, np.uint32)
        # Both halves of a word's hash, its first place in the ids and their number.
        self._known = [np.empty(0, kind) for kind in (np.uint64, np.uint64, np.int32, np.int32)]

    def _find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, where each word starts in it, and how many ids each has."""
        high, low = np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.uint64).reshape(-1, 2).T.copy()
        starts, sizes = np.zeros((2, len(words)), np.int32)
        new = np.ones(len(words), bool)
        if len(self._known[0]):
            at = np.minimum(np.searchsorted(self._known[0], high), len(self._known[0]) - 1)
            new = (self._known[0][at] != high) | (self._known[1][at] != low)
            starts, sizes = self._known[2][at], self._known[3][at]
        new = np.flatnonzero(new)
        batches = (new[i : i + self._batch_words] for i in range(0, len(new), self._batch_words))
        encoded = [ids for batch in batches for ids in self._encode([words[i] for i in batch])]
        sizes[new] = np.fromiter(map(len, encoded), np.int32, len(new))
        starts[new] = len(self._ids) + np.cumsum(sizes[new]) - sizes[new]
        ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(encoded), np.uint32)])
        if len(new) and len(self._known[0]) < MAX_KNOWN_WORDS:
            grown = [np.concatenate([old, values[new]]) for old, values in zip(self._known, (high, low, starts, sizes))]
            order = np.argsort(grown[0])
            self._known, self._ids = [values[order] for values in grown], ids
        return ids, starts, sizes

    def ids(self, words: pa.Array, counts: np.ndarray) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, given all texts' ``words`` and how many each has."""
        coded = words.dictionary_encode()
        ids, starts, sizes = self._find(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        give_back_memory()
        at = coded.indices.to_numpy()
        lengths = sizes[at]
        ends = np.cumsum(lengths, dtype=np.int64)
        # The place of each id: its word's start, and one more for each id of the word before it.
        every = ids[np.repeat(starts[at] - ends + lengths, lengths) + np.arange(lengths.sum())].astype("<u4").tobytes()
        bounds = 4 * np.r_[0, ends][np.cumsum(np.r_[0, counts])]
        return (every[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across a blank, so a word's ids are the same everywhere."""

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(model)
        tokenizer.encode_special_tokens = True
        mark = tokenizer.encode(MARK, add_special_tokens=False).ids

        def encode(words: list[str]) -> list[np.ndarray]:
            """The ids of each word. The words are encoded as one text, with a mark between any two."""
            ids = np.array(tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            marks = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else ()
            if len(marks) == len(words) - 1:
                return [ids[a:b] for a, b in zip([0, *(marks + 1).tolist()], [*marks.tolist(), len(ids)])]
            if len(words) == 1:
                return [ids]
            half = len(words) // 2  # a word has the mark
            return encode(words[:half]) + encode(words[half:])

        self._known = KnownWords(encode, 200)

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        for part in slices(texts, TEXT_BYTES):
            words = pc.split_pattern(pc.replace_substring(pc.fill_null(part, ""), "\n", " "), " ")
            yield from self._known.ids(words.flatten(), pc.list_value_length(words).to_numpy())


@lru_cache(maxsize=1)
def encoder(model: str) -> WordEncoder:
    """One encoder per Python worker, so that tasks share its known words."""
    return WordEncoder(model)
