"""Repairs against a search over all edits, on conversations made up for the test."""

import hashlib
import heapq
import random
import re

from tickerbook.llm.conversation_repair import repair_conversations, repair_reports

BARE = re.compile(r"[^ \t\n\x0b\f\r]")


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        inside = BARE.findall(text)
        out.append("blank" if not inside else "duplicate" if (role, text) in seen else "truncated" if inside[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def plain(turns):
    """Cost, edits and repaired turns: the least (cost, edits) over all ways, tried in that order."""
    found = faults(turns)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, roles, kept = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, kept
        state = (at, roles[-1:], cost, edits)
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        go = lambda price, edit, n, role, text: heapq.heappush(heap, (cost + price, edits + edit, at + n, roles + role[:1], kept + ((role, text),) if role else kept))
        for role in ("user", "assistant"):
            if edits[-2:] != "II":
                go(5, "I", 0, role, "")
        if at < len(turns):
            _, role, text = turns[at]
            go(2, "D", 1, "", "")
            if found[at] not in ("blank", "duplicate"):
                extra = 5 * (found[at] == "truncated")
                if role[:1] in ("s", "u", "a"):
                    go(extra, "K", 1, role, text)
                for new in ("user", "assistant"):
                    go(1 + extra, "R", 1, new, text)


def test_cheapest_repairs(spark):
    pick = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", " \t", "", "Yes. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    conversations = {c: [(t, pick.choice(roles), pick.choice(texts) if pick.random() < 0.6 else f"Text {t}.") for t in range(pick.randint(1, 7))]
                     for c in range(300)}
    rows = [(c, *turn, 0) for c, turns in conversations.items() for turn in turns]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    reports = {r.conv_id: r for r in repair_reports(frame).collect()}
    repaired = {}
    for r in repair_conversations(frame).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(reports) == len(conversations)
    for c, turns in conversations.items():
        cost, edits, kept = plain(turns)
        got, found = reports[c], faults(turns)
        assert (got.cost, got.audit, repaired.get(c, [])) == (cost, edits, list(kept)), turns
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert (got.blank, got.duplicate, got.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert got.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes."), (1, None, "user", "A."), (1, 5, "user", "A."), (1, 9, None, None), (1, 5, "user", "A."),
            (1 << 60, 3, "user", "Hi."), (1 << 60, 8, "assistant", "So.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair_reports(frame).collect()}
    assert (got[None].audit, got[None].cost, got[None].gaps) == ("KK", 0, 0)
    assert (got[1].duplicate, got[1].blank, got[1].gaps, got[1].illegal) == (2, 1, 3, 3)
    assert got[1 << 60].gaps == 4
    assert repair_reports(frame.limit(0)).count() == 0 and repair_conversations(frame.limit(0)).count() == 0


def test_long_conversation_over_many_batches(spark):
    n = 30001
    frame = spark.range(n).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Text ', id, '.') text")
    report = repair_reports(frame).first()
    assert report.audit in ("K" * (n - 1) + "D", "D" + "R" * (n - 1)) and report.cost == 2
    assert repair_conversations(frame).count() == n - 1
