"""Byte-level BPE encoding and decoding of whole texts.

A text is split into words by a pattern. The new words of many texts are merged
together, as arrays of tokens: each step looks up the pairs of lowest rank in all words
that still have one, and contracts them from the left. Decoding takes the bytes of each
id from the vocabulary.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.word_tokens import TEXT_BYTES, KnownWords, slices

#: How the vocabulary's texts are split into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DECODED_IDS = 1 << 18  # decoded at a time
OUTPUT_BYTES = 4 << 20  # texts whose ids are given back in one batch

NO_TOKEN = np.iinfo(np.int32).max


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line.

    Without a path it is ``byte_bpe_multi_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


class ByteBpe:
    """The merge table and vocabulary of one rank file."""

    def __init__(self, ranks: bytes):
        self._tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        known = self._tokens
        pairs = np.array(sorted((known[t[:i]] << 32 | known[t[i:]], rank) for t, rank in known.items() for i in range(1, len(t)) if t[:i] in known and t[i:] in known))
        self._pairs, self._merged = np.r_[pairs[:, 0], np.iinfo(np.int64).max], np.r_[pairs[:, 1], 0].astype(np.int32)
        self._byte_ids = np.array([known[bytes([b])] for b in range(256)], np.int32)
        by_id = {rank: token for token, rank in known.items()}
        self._bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 2)], pa.binary())  # the last one is of unknown ids
        self._split = regex.compile(SPLIT_PATTERN)
        self._known = KnownWords(self._encode_words, 10_000)

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word, which is not empty."""
        raw = [word.encode() for word in words]
        found = [self._tokens.get(r) for r in raw]
        parts = iter(self._merge([r for r, token in zip(raw, found) if token is None]))
        return [next(parts) if token is None else (token,) for token in found]

    def _joined(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The token that each token ``at`` makes with the next one of its word, or ``NO_TOKEN``."""
        after = np.minimum(at + 1, len(ids) - 1)
        pairs = ids[at].astype(np.int64) << 32 | ids[after]
        place = np.searchsorted(self._pairs, pairs)
        return np.where((self._pairs[place] == pairs) & (word[after] == word[at]) & (after > at), self._merged[place], NO_TOKEN)

    def _merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids left of each word when no two neighbours make a token.

        A pair that occurs several times in a word is contracted everywhere at once: a merged token
        only takes part in pairs of higher rank. In a run such as "aaaa" every other pair counts.
        """
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        ids = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        joined = self._joined(ids, word, np.arange(len(ids)))
        ended = []
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(joined, starts), np.diff(np.r_[starts, len(ids)]))
            going = lowest < NO_TOKEN
            if not going.all():
                ended.append((word[~going], ids[~going]))
                word, ids, joined, lowest = word[going], ids[going], joined[going], lowest[going]
            at = np.flatnonzero(joined == lowest)
            nth = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, nth, 0))
            at = at[(nth - run) % 2 == 0]
            ids[at] = joined[at]
            left = np.ones(len(ids), bool)
            left[at + 1] = False
            word, ids, joined = word[left], ids[left], joined[left]
            at -= np.arange(len(at))  # where the merged tokens are now
            changed = np.r_[at, at[at > 0] - 1]
            joined[changed] = self._joined(ids, word, changed)
        if not ended:
            return []
        word, ids = (np.concatenate(columns) for columns in zip(*ended))
        order = np.argsort(word, kind="stable")
        ids, ends = ids[order], np.cumsum(np.bincount(word)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null text."""
        for part in slices(texts, TEXT_BYTES):
            # Arrow strings take a fraction of the memory of Python's.
            split = [pa.array(self._split.findall(text.as_py() or ""), pa.string()) for text in part]
            yield from (np.frombuffer(ids, "<i4") for ids in self._known.ids(pa.concat_arrays(split), np.array([len(words) for words in split])))

    def decode(self, documents: list[np.ndarray]) -> pa.Array:
        """The bytes of each list of ids."""
        unknown = len(self._bytes) - 1
        ids = np.concatenate([*documents, np.array([unknown], np.int32)])
        found = self._bytes.take(pa.array(np.where((ids >= 0) & (ids < unknown), ids, unknown)))
        # The tokens' bytes lie one after another, so a document's are a stretch of them.
        ends = np.frombuffer(found.buffers()[1], np.int32)[np.cumsum([0, *map(len, documents)])]
        return pa.Array.from_buffers(pa.binary(), len(documents), [None, pa.py_buffer(ends), found.buffers()[2]])


@lru_cache(maxsize=1)
def _coder(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text of ``docs`` (``doc_id``, ``text``).

    A null or empty text has no ids. Special tokens are ordinary text. Repeated
    rows stay; an empty table gives an empty result; other columns are ignored.
    """
    ranks = read_ranks(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch.column(1), OUTPUT_BYTES):
                ids = list(_coder(ranks).encode(part))
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(ids)), lists], ["doc_id", "ids"])
                start += len(ids)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) plus ``decoded``, the bytes that the ids stand for."""
    ranks = read_ranks(ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.asarray(x.values.to_numpy(), np.int32) if x.is_valid else np.empty(0, np.int32) for x in batch.column(1)]
            ends = np.cumsum([len(x) for x in ids])
            start = 0
            while start < len(ids):  # about a million ids at a time
                stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + DECODED_IDS, "right")))
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, _coder(ranks).decode(ids[start:stop])], ["doc_id", "ids", "decoded"])
                start = stop

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, decoded binary")
