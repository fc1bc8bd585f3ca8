"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

A section ends at an empty line, a paragraph at a line end; the leaves are runs of up to `WORDS`
words within a paragraph.  Every node is the SHA-256 of its children's, so two texts are equal
exactly when their roots are, and where they differ only the branches above an edit do.

A fingerprint is one string: the root, a colon, then the leaves' first `LEAF` hex digits in order,
paragraphs parted by "." and sections by "/".  It is about a fifth as long as the text, and enough
to tell how alike two texts are and where they part, without the texts.

All functions take and return columns, so the work stays in Spark's own expressions.  Defined
results: a null text counts as empty; an empty text has one paragraph without leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
LEAF = 8
ROOT = 64
# White space stays with the words before it, so that leaves cover every character.
LEAVES = rf"\s*+(?:\S++\s*+){{1,{WORDS}}}+|\s++"


def _leaves(paragraph: Column) -> Column:
    return F.transform(F.regexp_extract_all(paragraph, F.lit(LEAVES), 0), lambda leaf: F.sha2(leaf, 256))


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ","), 256)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text."""
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), lambda section: F.transform(
        F.split(section, "\n", -1), lambda paragraph: _leaves(paragraph)))
    # Each level keeps its node and its leaves' short forms, so that no level is hashed twice.
    paragraphs = F.transform(sections, lambda section: F.transform(section, lambda leaves: F.struct(
        _node(leaves).alias("node"), F.array_join(F.transform(leaves, lambda leaf: F.substring(leaf, 1, LEAF)), "").alias("short"))))
    tops = F.transform(paragraphs, lambda section: F.struct(
        _node(section.getField("node")).alias("node"), F.array_join(section.getField("short"), ".").alias("short")))
    whole = F.transform(F.array(tops), lambda t: F.concat(_node(t.getField("node")), F.lit(":"), F.array_join(t.getField("short"), "/")))
    return F.element_at(whole, 1)


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprints share, from 0 to 1: their common leaves, the root counting as one; 1 only for equal texts."""
    parts = lambda print_: F.array_distinct(F.regexp_extract_all(F.substring(print_, ROOT + 1, 1 << 30), F.lit(f"[0-9a-f]{{{LEAF}}}"), 0))
    shares = F.transform(F.array(F.struct(parts(one).alias("a"), parts(other).alias("b"))), lambda p: (
        2 * F.size(F.array_intersect(p.getField("a"), p.getField("b"))) / (F.size(p.getField("a")) + F.size(p.getField("b")) + 2)))
    return F.when(one == other, F.lit(1.0)).otherwise(F.element_at(shares, 1))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Where `one` differs from `other`: (section, paragraph) from 0 of every paragraph of `one` that `other` has nowhere."""
    branches = lambda print_: F.split(F.substring(print_, ROOT + 2, 1 << 30), "/", -1)
    known = F.flatten(F.transform(branches(other), lambda section: F.split(section, "\\.", -1)))
    found = F.transform(branches(one), lambda section, i: F.filter(
        F.transform(F.split(section, "\\.", -1), lambda paragraph, k: F.struct(i.alias("section"), k.alias("paragraph"), paragraph.alias("leaves"))),
        lambda p: ~F.array_contains(known, p.getField("leaves"))))
    return F.transform(F.flatten(found), lambda p: F.struct(p.getField("section").alias("section"), p.getField("paragraph").alias("paragraph")))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and fingerprint of every row of `docs` (doc_id, text)."""
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), fingerprint(F.col("text")).alias("fingerprint"))
