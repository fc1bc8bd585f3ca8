"""Removal of repeated passages: seed on winnowed anchors, extend both ways, keep maximal repeats.

Every window of `WINDOW` words has one anchor: the `ANCHOR`-word run inside it with the
smallest hash.  Equal windows have equal anchors, so all repeats are found among places
that share an anchor, at a seventh of the rows that hashing every window would shuffle.

1. Seed: neighbouring windows with the same anchor form a stretch.  Stretches are sorted by
   anchor and by the hash of their whole text.
2. Extend: a stretch whose whole text stands earlier is a repeat as it is.  Where stretches
   share only the anchor, the first of each text is compared window by window.
3. Windows that stand earlier are joined into maximal repeats, whose words go.

Repeats within one slice of text are settled before the shuffle, and the sorted rows are read
as a stream, so a passage that a third of all documents hold needs no more memory than others.

Defined results: a null or blank text has no words and stays as it is; a null doc_id sorts
first; rows that repeat both doc_id and text count as one document and share its result, and
other texts under the same doc_id are documents of their own.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.llm.shared import ddl, folded, id_or_lowest, unfolded, written
from tickerbook.llm.words import gram_hashes, mix, run_hashes, text_slices, word_bounds, word_hashes, WORD_BASE

WINDOW = 20
ANCHOR = 6

#: A place is one long: the text's check value, the first window's word number, the number of windows.
COUNT_BITS, START_BITS = 4, 31
PLACES = "anchor long, content long, doc long, place long"


def removed_passages(docs: DataFrame) -> DataFrame:
    """Rows (doc, check, spans): for each document with repeats, (first word, end) of the runs to remove."""
    texts = docs.select(id_or_lowest("doc_id").alias("doc"), "text", check_value("text").alias("check"))
    places = texts.mapInArrow(_stretches, PLACES)
    settled = written(_sorted(places).mapInArrow(_settle, PLACES + ", state int"), "repeats")

    open_places = settled.where("state = 1").groupBy("doc", _check_of("place").alias("check")).agg(
        F.collect_list(F.struct("anchor", "place")).alias("open"))
    windows = texts.join(open_places, ["doc", "check"]).mapInArrow(_windows, PLACES)
    found = _sorted(windows).mapInArrow(_settle, PLACES + ", state int").where("state = 0")
    return settled.where("state = 0").select("doc", "place").unionByName(found.select("doc", "place")).groupBy(
        "doc", _check_of("place").alias("check")).agg(F.collect_list("place").alias("places"))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Documents without the words of any `WINDOW`-word window that also starts earlier.

    Returns every row's doc_id (and `rest`, if there), n_words, n_removed, kept_sha256 (of the kept
    words joined by single spaces) and, if asked, kept_text (with the white space that it had).
    """
    carried = [c for c in ("doc_id", "rest") if c in docs.columns]
    keyed = docs.select(*carried, "text", id_or_lowest("doc_id").alias("doc"), check_value("text").alias("check"))
    keyed = keyed.join(removed_passages(docs), ["doc", "check"], "left").select(*carried, "text", "places")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _kept_words(batch, carried, with_text)

    return keyed.mapInArrow(kept, ddl(keyed.select(*carried)) + ", n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text)


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs`, all columns, with repeated passages cut from their texts."""
    return unfolded(remove_repeats(folded(docs)), docs.columns, "kept_text")


def check_value(text: str):
    """28 bits that tell apart different texts under one doc_id."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 36)


def _check_of(place: str):
    return F.shiftrightunsigned(F.col(place), COUNT_BITS + START_BITS)


def _sorted(places: DataFrame) -> DataFrame:
    return places.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "place")


def _rows(anchor, content, doc, place, **more) -> pa.RecordBatch:
    longs = {"anchor": anchor, "content": content, "doc": doc, "place": place}
    return pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64)) for k, v in longs.items()} | {k: pa.array(v) for k, v in more.items()})


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every stretch of windows with one anchor.

    A stretch that repeats within the slice is settled here: its row has no anchor of its own
    but the doc's hash, to spread such rows, and a count of 0 marks it; content then holds the count.
    """
    for batch in batches:
        ids, checks = batch.column("doc").to_numpy(), batch.column("check").to_numpy()
        for row, offsets, data in text_slices(batch.column("text")):
            _, _, words, rows = word_hashes(data, offsets)
            if len(words) < WINDOW:
                continue
            grams = gram_hashes(words, ANCHOR)
            text_of = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            anchor = _smallest(grams, WINDOW - ANCHOR + 1)
            first = np.flatnonzero(text_of[:len(anchor)] == text_of[WINDOW - 1:])  # windows within one text
            if not len(first):
                continue
            at = anchor[first]
            begins = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (np.diff(first) != 1)])
            count = np.diff(np.r_[begins, len(first)])
            start, at = first[begins], at[begins]
            content = mix(run_hashes(words, start, start + count + (WINDOW - 1), WORD_BASE) + (at - start).astype(np.uint64))
            doc = ids[row + text_of[start]]
            place = (checks[row + text_of[start]] << (COUNT_BITS + START_BITS)) | ((start - rows[text_of[start]]) << COUNT_BITS) | count
            key = grams[at]
            order = np.lexsort((place, doc, content, key))
            key, content, doc, place = key[order], content[order], doc[order], place[order]
            again = np.r_[False, (key[1:] == key[:-1]) & (content[1:] == content[:-1]) & ((doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))]
            key[again] = mix(doc[again].astype(np.uint64) + (place[again] >> COUNT_BITS).astype(np.uint64))
            content[again] = (place[again] & 15).astype(np.uint64)
            place[again] &= ~15
            yield _rows(key, content, doc, place)


def _smallest(grams: np.ndarray, span: int) -> np.ndarray:
    """For every run of `span` grams, the place of the smallest (the first, among equals)."""
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    have = 1
    while have < span:
        step = min(have, span - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, content and place: repeats (state 0), and first places whose anchor has other contents (state 1).

    The first row of a group may wait in `held` until the next batch shows whether it is open.
    """
    held = None  # anchor, content, doc, place of the last content's first row; whether its anchor had another content before
    for batch in batches:
        anchor, content, doc, place = (batch.column(k).to_numpy() for k in ("anchor", "content", "doc", "place"))
        done = (place & 15) == 0
        if done.any():
            yield _rows(anchor[done], content[done], doc[done], place[done] | content[done], state=np.zeros(done.sum(), np.int32))
            anchor, content, doc, place = (x[~done] for x in (anchor, content, doc, place))
        if not len(anchor):
            continue
        before = held is not None
        if before:
            anchor, content, doc, place = (np.r_[h, x] for h, x in zip(held[:4], (anchor, content, doc, place), strict=True))
        same_anchor = np.r_[False, anchor[1:] == anchor[:-1]]
        new = np.r_[True, ~same_anchor[1:] | (content[1:] != content[:-1])]
        firsts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        repeat = ~new & ((doc != doc[firsts][group]) | (place != place[firsts][group]))
        after_other = same_anchor[firsts]
        if before:
            after_other[0] = held[4]
        is_open = after_other | np.r_[after_other[1:] & (anchor[firsts][1:] == anchor[firsts][:-1]), False]
        last = firsts[-1]
        held = (anchor[last], content[last], doc[last], place[last], bool(after_other[-1]))
        is_open[-1] = False
        for rows, state in ((repeat, 0), (firsts[is_open], 1)):
            part = [x[rows] for x in (anchor, content, doc, place)]
            if len(part[0]):
                yield _rows(*part, state=np.full(len(part[0]), state, np.int32))
    if held is not None and held[4]:
        yield _rows(*(np.array([x]) for x in held[:4]), state=np.ones(1, np.int32))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every single window of the open stretches, as a stretch of one window."""
    for batch in batches:
        ids, opened = batch.column("doc").to_numpy(), batch.column("open")
        bounds = opened.offsets.to_numpy()
        anchors = opened.values.field("anchor").to_numpy()
        places = opened.values.field("place").to_numpy()
        for row, offsets, data in text_slices(batch.column("text")):
            _, _, words, rows = word_hashes(data, offsets)
            n = len(offsets) - 1
            lo, hi = bounds[row], bounds[row + n]
            text_of = np.repeat(np.arange(n), np.diff(bounds[row:row + n + 1]))
            place, anchor = places[lo:hi], anchors[lo:hi]
            count = place & 15
            each = np.repeat(np.arange(len(place)), count)
            start = ((place >> COUNT_BITS) & ((1 << START_BITS) - 1))[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            at = start + rows[text_of[each]]
            check = place[each] >> (COUNT_BITS + START_BITS) << (COUNT_BITS + START_BITS)
            yield _rows(anchor[each], run_hashes(words, at, at + WINDOW, WORD_BASE), ids[row + text_of[each]], check | (start << COUNT_BITS) | 1)


def _kept_words(batch: pa.RecordBatch, carried: list[str], with_text: bool) -> Iterator[pa.RecordBatch]:
    places = batch.column("places")
    bounds, values = places.offsets.to_numpy(), places.values.to_numpy()
    valid = places.is_valid().to_numpy(zero_copy_only=False)
    for row, offsets, data in text_slices(batch.column("text")):
        starts, _, rows = word_bounds(data, offsets)
        raw = data.tobytes()
        n = len(offsets) - 1
        removed, shas, texts = np.zeros(n, np.int64), [], []
        for i in range(n):
            kept = raw[offsets[i]:offsets[i + 1]]
            if valid[row + i]:
                place = values[bounds[row + i]:bounds[row + i + 1]]
                first = (place >> COUNT_BITS) & ((1 << START_BITS) - 1)
                edge = np.zeros(rows[i + 1] - rows[i] + 1, np.int64)
                np.add.at(edge, first, 1)
                np.add.at(edge, first + (place & 15) + (WINDOW - 1), -1)
                gone = np.cumsum(edge)[:-1] > 0
                removed[i] = gone.sum()
                turn = np.flatnonzero(np.diff(np.r_[False, gone])) + rows[i]  # words at which removal begins or ends
                cuts = [offsets[i], *starts[turn].tolist(), offsets[i + 1]]
                kept = b"".join([raw[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=False)])
            shas.append(hashlib.sha256(b" ".join(kept.split())).hexdigest())
            texts.append(kept)
        columns = {c: batch.column(c).slice(row, n) for c in carried}
        columns |= {"n_words": pa.array(np.diff(rows)), "n_removed": pa.array(removed), "kept_sha256": pa.array(shas, pa.string())}
        if with_text:
            columns["kept_text"] = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_pydict(columns)
