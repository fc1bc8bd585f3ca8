"""Byte-level BPE by a rank file, as relational queries that DuckDB runs inside each partition.

Encoding: a recursive query holds one row for each position of each word's tokens.  A step
joins neighbouring rows with the merge table and contracts the word's leftmost pair of minimum
rank; words without such a pair are done.  That keeps the rows of every step, so for words of more
than `LONG` bytes a second query keeps only the current tokens, and a step contracts the pair of
minimum rank wherever it occurs.  In a trained rank file no merge brings forth a pair of lower
rank, so both ways give the same ids.  Decoding: ids are joined with the vocabulary and their bytes
gathered by an ordered aggregation.  All of this runs on words not met before only; see `encoding`
for how texts are cut and results kept.

Defined results: a null text is empty and has no ids; every row returns once, repeated ids
included; extra columns are ignored.  A long word takes one step for each different rank it contracts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickerbook.llm.encoding import PLAIN, PieceCache, as_pieces, gathered, piece_starts, tokenizer_file
from tickerbook.llm.words import text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 1_000_000
LONG = 64

#: `best` packs a pair's rank, the place of its left token, and that token's length, so min() finds the pair to contract.
CONTRACT = """
WITH RECURSIVE step AS (
  SELECT 0 AS i, word, spot, len, token FROM letters
  UNION ALL
  SELECT i + 1, step.word, spot, CASE WHEN spot = place THEN whole ELSE len END, CASE WHEN spot = place THEN rank ELSE token END
  FROM step JOIN (
    SELECT word, best >> 40 AS rank, (best >> 8) & 4294967295 AS place, best & 255 AS left_len
    FROM (SELECT l.word, min(m.best | (l.spot << 8)) AS best
          FROM step l JOIN step r ON r.spot = l.spot + l.len JOIN merges m ON m.pair = l.token * 4294967296 + r.token
          GROUP BY l.word)) chosen ON chosen.word = step.word
  JOIN vocabulary ON id = rank
  WHERE spot <> place + left_len)
SELECT spot, word, token FROM step JOIN (SELECT word, max(i) AS i FROM step GROUP BY word) USING (word, i) ORDER BY spot
"""
#: `turn` numbers a run of overlapping pairs, as in aaaa; every other one is contracted, from the left.  Length 0 marks a token
#: taken in.  A step sees only rows that the last one changed, so `i` changes in all rows of words still at work.
CONTRACT_LONG = """
WITH RECURSIVE step(spot, i, word, len, token) USING KEY (spot) AS (
  SELECT spot, 0, word, len, token FROM letters
  UNION
  (WITH live AS (SELECT * FROM step WHERE len > 0),
  pairs AS (
    SELECT l.word, l.spot, l.len, l.token = r.token AS twin, best >> 40 AS rank
    FROM live l JOIN live r ON r.spot = l.spot + l.len JOIN merges ON pair = l.token * 4294967296 + r.token),
  least AS (SELECT word, min(rank) AS rank FROM pairs GROUP BY word),
  found AS (SELECT * FROM pairs JOIN least USING (word, rank)),
  twins AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY spot) AS n FROM found WHERE twin),
  turns AS (SELECT *, row_number() OVER (PARTITION BY word, spot - n * len ORDER BY spot) AS turn FROM twins),
  chosen AS (SELECT spot, len, rank FROM found WHERE NOT twin UNION ALL SELECT spot, len, rank FROM turns WHERE turn % 2 = 1),
  changes AS (SELECT spot, whole AS len, rank AS token FROM chosen JOIN vocabulary ON id = rank UNION ALL SELECT spot + len, 0, 0 FROM chosen)
  SELECT live.spot, i + 1, live.word, coalesce(changes.len, live.len), coalesce(changes.token, live.token)
  FROM live JOIN least USING (word) LEFT JOIN changes USING (spot)))
SELECT spot, word, token FROM step WHERE len > 0 ORDER BY spot
"""
GATHER = "SELECT string_agg(bytes, '' ORDER BY spot) AS text FROM ids JOIN vocabulary USING (id) GROUP BY run ORDER BY run"


class RankBpe:
    """Encoder and decoder of one rank file; each worker process keeps one."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.split = regex.compile(pattern).findall
        self.letter = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        pairs = [(ranks[t[:k]] << 32 | ranks[t[k:]], r << 40 | k) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self._table("merges", pair=np.array([p for p, _ in pairs]), best=np.array([b for _, b in pairs]))
        # Bytes are written as the characters of the same numbers, as DuckDB aggregates text.
        self._table("vocabulary", id=np.array(list(ranks.values())), whole=np.array([len(t) for t in ranks]), bytes=[t.decode("latin-1") for t in ranks])
        breaks = np.zeros(max(ranks.values()) + 1, bool)
        breaks[[r for t, r in ranks.items() if t[:1] in (b" ", b"\n")]] = True
        self.encoder = PieceCache(piece_starts, self._encode, np.uint32, CACHED)
        self.decoder = PieceCache(lambda ids, offsets: _run_starts(breaks, ids, offsets), self._decode, np.uint8, CACHED)

    def _table(self, name: str, **columns) -> None:
        table = pa.table(columns)
        self.db.register("given", table)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _encode(self, values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words: dict[bytes, int] = {}
        found, matches = [], []
        for piece in as_pieces(values, lengths):
            text = piece.decode()
            parts = [piece] if PLAIN(text) else [x.encode() for x in self.split(text)]
            matches.append(len(parts))
            found += [words.setdefault(x, len(words)) for x in parts]
        size = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), size)
        data = np.frombuffer(b"".join(words), np.uint8)
        letters = pa.table({"word": word, "spot": np.arange(len(data)) + word, "len": np.ones(len(data), np.int64), "token": self.letter[data]})
        is_long = size[word] > LONG
        done = self._contract(CONTRACT, letters.filter(pa.array(~is_long)))
        if is_long.any():
            done = pa.concat_tables([done, self._contract(CONTRACT_LONG, letters.filter(pa.array(is_long)))]).sort_by("spot")
        count = np.bincount(done["word"].to_numpy(), minlength=len(words))
        found = np.array(found)
        ids, each = gathered(done["token"].to_numpy(), (np.cumsum(count) - count)[found], count[found])
        return ids, np.add.reduceat(each, np.cumsum(matches) - matches)

    def _contract(self, query: str, letters: pa.Table) -> pa.Table:
        self.db.register("letters", letters)
        tokens = self.db.sql(query).to_arrow_table()
        self.db.unregister("letters")
        return tokens

    def _decode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.db.register("ids", pa.table({"run": np.repeat(np.arange(len(lengths)), lengths), "spot": np.arange(len(ids)), "id": ids.astype(np.int64)}))
        texts = [t.encode("latin-1") for t, in self.db.execute(GATHER).fetchall()]
        self.db.unregister("ids")
        return np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])


def _run_starts(breaks: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Runs of ids that begin where a text does or with white space, so that most repeat."""
    begins = np.r_[breaks[ids], False]
    begins[offsets] = True
    begins[-1] = False
    return np.flatnonzero(begins)


@lru_cache(maxsize=1)
def rank_bpe(path: str, pattern: str) -> RankBpe:
    return RankBpe(path, pattern)


def encode_and_decode(docs: DataFrame, ranks: str | None = None, pattern: str = PATTERN, with_outputs: bool = True) -> DataFrame:
    """Ids of every whole text and the bytes they decode to.

    Returns doc_id, n_tokens, ids_sha256 (little-endian 32-bit ids), decoded_sha256 and, if asked, ids and decoded.
    """
    path = ranks or tokenizer_file(None, "byte_bpe_multi_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = rank_bpe(path, pattern)
        for batch in batches:
            for row, offsets, data in text_slices(batch.column("text")):
                ids, bounds = bpe.encoder.apply(data, offsets)
                decoded, places = bpe.decoder.apply(ids, bounds)
                raw, text = memoryview(ids.astype("<u4")).cast("B") if len(ids) else b"", memoryview(decoded) if len(decoded) else b""
                b, p = bounds.tolist(), places.tolist()
                columns = {"doc_id": batch.column("doc_id").slice(row, len(b) - 1), "n_tokens": pa.array(np.diff(bounds)),
                           "ids_sha256": pa.array([hashlib.sha256(raw[4 * i:4 * j]).hexdigest() for i, j in zip(b[:-1], b[1:], strict=True)]),
                           "decoded_sha256": pa.array([hashlib.sha256(text[i:j]).hexdigest() for i, j in zip(p[:-1], p[1:], strict=True)])}
                if with_outputs:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                    columns["decoded"] = pa.array([bytes(text[i:j]) for i, j in zip(p[:-1], p[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    out = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>, decoded binary" if with_outputs else "")
    return docs.select("doc_id", "text").mapInArrow(run, out)
