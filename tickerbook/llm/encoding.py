"""Token ids of whole texts through a cache of the pieces between white space.

Splitting patterns of byte-pair tokenizers never join a solid character to white space after
it, nor a letter to a punctuation mark, so texts can be cut there and each piece encoded alone.  Most
pieces repeat: only new ones reach the tokenizer, the rest is array look-ups.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from tickerbook.llm.words import BYTE_BASE, run_hashes, text_slices

#: Pieces kept by a worker process; past this it starts its cache anew.
CACHE_PIECES = 1_000_000


LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, bool)
MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every piece.

    Pieces begin where texts begin, at white space after a solid character, at a punctuation
    mark after a letter, and after a single line break or tab.  Characters whose last bytes
    could be white space beyond ASCII are not cut after.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.zeros(len(data) + 1, bool)
    cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    last, middle, lead = data[cut - 1], data[np.maximum(cut - 2, 0)], data[np.maximum(cut - 3, 0)]
    wide = (last >= 128) & ((middle == 0xC2) | ((lead >= 0xE1) & (lead <= 0xE3) & ((middle == 0x9A) | (middle == 0x80) | (middle == 0x81))))
    begins[cut[~wide]] = True
    begins[1:-1] |= LETTER[data[:-1]] & MARK[data[1:]]
    begins[2:-1] |= ~space[2:] & space[1:-1] & (data[1:-1] != 32) & ~space[:-2] & (data[:-2] < 128)
    begins[offsets] = True
    begins[-1] = False
    return np.flatnonzero(begins)


class PieceCache:
    """Translates runs of numbers piece by piece, such as bytes to ids, keeping what each piece gives.

    `starts` finds the pieces of a slice; `translate` takes the numbers of new pieces, one after
    another, with each one's length, and returns their results likewise.
    """

    def __init__(self, starts: Callable, translate: Callable, kind: type, most: int = CACHE_PIECES):
        self.starts, self.translate, self.kind, self.most = starts, translate, kind, most
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.bounds = np.zeros(1, np.int64)
        self.results = np.zeros(0, self.kind)

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Results of all texts of a slice, one after another, and where each text's begin (and the end)."""
        starts = self.starts(data, offsets)
        if not len(starts):
            return np.zeros(0, self.kind), np.zeros(len(offsets), np.int64)
        ends = np.r_[starts[1:], len(data)]
        codes, hashes = pd.factorize(run_hashes(data, starts, ends, BYTE_BASE))
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        new = np.ones(len(order), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[order][inside]
        if new.any():
            if len(self.known) > self.most:
                self.clear()
                new[:] = True
            first = np.empty(len(hashes), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            some = first[order][new]
            self._learn(hashes[order][new], *gathered(data, starts[some], ends[some] - starts[some]))
            at = np.searchsorted(self.known, hashes[order])
        place = np.empty(len(hashes), np.int64)
        place[order] = self.place[at]
        place = place[codes]
        count = self.bounds[place + 1] - self.bounds[place]
        results, _ = gathered(self.results, self.bounds[place], count)
        return results, np.r_[0, np.cumsum(count)][np.searchsorted(starts, offsets)]

    def _learn(self, hashes: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> None:
        results, counts = self.translate(values, lengths)
        known = np.r_[self.known, hashes]
        place = np.r_[self.place, len(self.place) + np.arange(len(hashes))]
        order = np.argsort(known, kind="stable")
        self.known, self.place = known[order], place[order]
        self.bounds = np.r_[self.bounds, self.bounds[-1] + np.cumsum(counts)]
        self.results = np.r_[self.results, results.astype(self.kind)]


def gathered(values: np.ndarray, begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """values[begin:begin + count] of all runs, one after another, and `count`."""
    total = np.cumsum(count)
    return values[np.repeat(begin - total + count, count) + np.arange(total[-1] if len(total) else 0)], count


def as_pieces(values: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    raw, ends = values.tobytes(), np.cumsum(lengths)
    return [raw[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]


@lru_cache(maxsize=2)
def file_encoder(path: str) -> PieceCache:
    """An encoder by a tokenizer file of the tokenizers library, kept by the worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    form = next((f for f in (_spaced, _folded) if all(
        [t.id for t in tokenizer.model.tokenize(f(x))] == tokenizer.encode(x, add_special_tokens=False).ids for x in PROBES)), None)

    def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Plain words go straight to the model, which the library's splitting would only slow down."""
        texts, model = [p.decode() for p in as_pieces(values, lengths)], tokenizer.model
        parts = [[t.id for t in model.tokenize(form(x))] if form and PLAIN(x) else None for x in texts]
        rest = [i for i, p in enumerate(parts) if p is None]
        for i, e in zip(rest, tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False), strict=True):
            parts[i] = e.ids
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        return np.fromiter(chain.from_iterable(parts), np.uint32, counts.sum()), counts

    return PieceCache(piece_starts, encode, np.uint32)


#: One word of basic Latin letters, which every splitting pattern leaves whole.
PLAIN = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch
PROBES = (" Plain", "word", " \u00c9t\u00e9", "\u00fcBER", " internationalisation")

#: Byte-level vocabularies write each byte as one printable character: itself, or the next free one from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: b for b in PRINTED} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTED)}


def _spaced(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(BYTE_CHARS)


def _folded(piece: str) -> str:
    return _spaced(piece.lstrip(" ").lower())


def encoded(batch: pa.RecordBatch, path: str, end_id: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, bounds) for slices of the batch's texts, each text closed by `end_id`."""
    encoder = file_encoder(path)
    for row, offsets, data in text_slices(batch.column("text")):
        ids, bounds = encoder.apply(data, offsets)
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        yield row, ids, bounds


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
