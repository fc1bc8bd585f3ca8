"""Packing and token files against the tokenizers library and exact round trips; texts are made up for the test."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tickerbook.llm.packing import fullest, pack_documents, plan_sequences
from tickerbook.llm.token_files import LEAST_USES, compress, expand, read_document, read_tokens, write_tokens

SCHEMA = "doc_id long, text string"
ODD = [(1, None), (1, ""), (2, " \n "), (None, "null id"), (3, "a  b  \n c   d "), (4, "<|endoftext|> hi <|startoftext|>x"),
       (5, "don't\n\nWe've\tit\n X_y\r\nz 12ab,;é\nQ ı İx ﬁ é 　\n  \nw"), (6, "x\x00 y"),
       (7, "long word " * 9000), (8, "same"), (8, "same"), (9, "z" * 5000)]


def ids_of(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [e.ids + [2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def stored(spark, name):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()]


@pytest.mark.parametrize("name", [None, "odd"])
def test_packing(spark, name):
    rows = stored(spark, name) if name else ODD
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = Counter()
    for (doc, _), ids in zip(rows, ids_of("byte_bpe_50k.json", [t for _, t in rows]), strict=True):
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)] if len(ids) > 1024 else [0, len(ids)]
        want.update((doc, k, a, b - a, crc(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    assert all(crc(r.ids) == r.ids_crc32 for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    least = -(-sum(r.length for r in got) // 1024)
    assert len(sequences) <= least * 1.01 + 1


def test_plan_places_every_piece_and_fills_sequences():
    rng = random.Random(3)
    counts = Counter(min(1024, int(rng.expovariate(1 / 300)) + 1) for _ in range(20000))
    plan = plan_sequences(dict(counts), 1024)
    used = defaultdict(int)
    for size, n in counts.items():
        sequence, offset = plan.places(np.full(n, size), np.arange(n))
        assert len({*zip(sequence.tolist(), offset.tolist(), strict=True)}) == n
        for s in sequence.tolist():
            used[s] += size
    assert max(used.values()) <= 1024
    assert len(used) <= -(-sum(used.values()) // 1024) + 1
    assert fullest({7: 1, 5: 3, 4: 2}, 16) == {7: 1, 5: 1, 4: 1}


@pytest.mark.parametrize("name", [None, "odd"])
def test_token_files(spark, name, tmp_path):
    rows = stored(spark, name) if name else ODD
    path = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    got = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    ids = defaultdict(list)
    for (doc, _), x in zip(rows, ids_of("word_bpe_49k.json", [t for _, t in rows]), strict=True):
        ids[doc].append(x)
    start = 0
    for r in got:
        assert r.start == start and r.ids in ids[r.doc_id] and (r.n_tokens, r.ids_crc32) == (len(r.ids), crc(r.ids))
        start += r.n_tokens
    keys = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert keys == sorted(keys) and len(got) == len(rows)
    for doc in (rows[3][0], rows[-1][0]):
        if doc is not None:
            assert sorted(read_document(spark, path, doc)) == sorted(ids[doc])


def test_grammar_round_trip():
    rng = np.random.default_rng(4)
    for ids in (np.zeros(0, np.int64), np.full(999, 7), rng.integers(0, 5, 4000), np.tile(rng.integers(0, 40000, 50), 300)):
        base, rules, lengths, symbols = compress(ids)
        assert (expand(base, rules, symbols) == ids).all()
        assert len(symbols) < 0.7 * len(ids) or not len(ids)
        assert [len(expand(base, rules, np.array([base + k]))) for k in range(len(rules))] == lengths.tolist()


def test_no_frequent_pair_is_left():
    passage = np.random.default_rng(5).integers(0, 40000, 600)
    _, _, lengths, symbols = compress(np.tile(passage, 40))
    assert max(Counter(zip(symbols[:-1].tolist(), symbols[1:].tolist(), strict=True)).values()) < LEAST_USES
    assert lengths.max() > 16


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack_documents(empty).count() == 0
    write_tokens(empty, str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
