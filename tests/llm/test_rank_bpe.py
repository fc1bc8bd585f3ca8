"""Ids against the tiktoken library, and exact round trips; odd texts are made up for the test."""

import base64
import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tests.llm.test_tokens import ODD, SCHEMA, stored
from tickerbook.llm.rank_bpe import PATTERN, encode_and_decode


LETTERS = np.random.default_rng(5)
LONG_WORDS = [(20 + i, "".join(LETTERS.choice(list(letters), n))) for i, (letters, n) in enumerate([("y", 50_000), ("acgt", 50_000), ("etaoinshr", 4_000), ("é好a", 300)])]


@pytest.mark.parametrize("name", [None, "odd", "sf0.01"])
def test_same_ids_as_the_library_and_exact_round_trip(spark, name):
    rows = stored(spark, name) if name else ODD + [(10, "y" * 300)] + LONG_WORDS
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for doc, text in rows:
        ids = library.encode_ordinary(text or "")
        want[doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    got = encode_and_decode(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got) == want
    assert all(hashlib.sha256(r.decoded).hexdigest() == r.decoded_sha256 and len(r.ids) == r.n_tokens for r in got)


def test_empty_table(spark):
    assert encode_and_decode(spark.createDataFrame([], SCHEMA)).count() == 0
