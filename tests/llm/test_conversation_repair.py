"""Conversation repair on small made-up chats, checked by trying all edits."""

import hashlib
import heapq
import itertools

import numpy as np
import pytest

from prepaidlens.llm.conversation_repair import HELD_CHARS, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, key string, fault int"
NAMES = {"u": "user", "a": "assistant", "s": "system", "t": "tool"}
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}


def make(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def cheapest(rows):
    """Cost and audit of the cheapest repair of (role initial, fault) rows: tries edits by cost, then in order."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, audit
        if (audit, i, last) in seen:
            continue
        seen.add((audit, i, last))
        if not audit.endswith("II"):
            for new in set(FOLLOWERS[last]) - {"s"}:
                heapq.heappush(queue, (cost + 2, audit + "I", i, new))
        if i == len(rows):
            continue
        role, fault = rows[i]
        heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last))
        if fault not in ("blank", "duplicate"):
            for new in FOLLOWERS[last]:
                if new == role:
                    heapq.heappush(queue, (cost + (fault == "truncated"), audit + "K", i + 1, new))
                if new != "s":
                    heapq.heappush(queue, (cost + 2 + (fault == "truncated"), audit + "R", i + 1, new))


@pytest.mark.parametrize("held_chars", [HELD_CHARS, 200])
def test_repairs_are_the_cheapest(spark, held_chars):
    """Also with rows that wait in files after every third turn."""
    rng = np.random.default_rng(5)
    chats = [list(c) for n in range(4) for c in itertools.product("suat", repeat=n)]
    chats += [list(rng.choice(list("ssuuuaaat"), rng.integers(4, 9))) for _ in range(60)]
    texts = {"": "Fine {}.", "truncated": "Cut off {}", "blank": " \t", "duplicate": "Again."}
    rows, want = [], {}
    for conv, chat in enumerate(chats):
        faults = [str(rng.choice(["", "", "", "truncated", "blank"])) for _ in chat]
        rows += [(conv, turn, NAMES[role], texts[fault].format(turn)) for turn, (role, fault) in enumerate(zip(chat, faults))]
        if chat:
            want[conv] = (*cheapest(list(zip(chat, faults))), faults.count("blank"), faults.count("truncated"))
    order = rng.permutation(len(rows))
    report = repair_report(make(spark, [rows[i] for i in order]), held_chars).collect()
    assert {r.conv_id: (r.cost, r.audit, r.blank, r.truncated) for r in report} == want

    turns = repair_conversations(make(spark, rows), held_chars).orderBy("conv_id", "position").collect()
    chats_after = {k: list(g) for k, g in itertools.groupby(turns, key=lambda r: r.conv_id)}
    for r in report:
        chat = chats_after.get(r.conv_id, [])
        roles = "".join(t.role[0] for t in chat)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and (roles != "s")
        assert "".join(t.edit for t in chat) == r.audit.replace("D", "")
        lines = "\n".join(f"{t.role}:{t.text}" for t in chat)
        assert r.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_counts_of_a_damaged_chat(spark):
    rows = [(1, None, "user", "No turn."), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (1, 7, "user", None),
            (1, 8, None, "Who says this?"), (1, 9, "assistant", "Cut"), (2, None, "system", "Only."),
            (None, 1, "user", "No id."), (None, 2, "assistant", "None?")]
    found = {r.conv_id: r for r in repair_report(make(spark, rows)).collect()}
    a = found[1]
    assert (a.gaps, a.blank, a.duplicate, a.truncated, a.illegal) == (3, 1, 1, 1, 3)
    assert (a.audit, a.cost) == ("KKDDRK", 9)
    assert (found[2].gaps, found[2].audit, found[2].cost) == (0, "D", 3)
    assert found[None].audit == "KK"


def test_one_giant_chat_spans_many_batches(spark):
    n = 40_000
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(n) if t != 20_001]
    a = repair_report(make(spark, rows), held_chars=50_000).first()
    assert (a.gaps, a.illegal, a.cost) == (1, 1, 2)
    assert a.audit == "K" * 20_001 + "I" + "K" * (n - 20_002)


def test_empty_table(spark):
    assert repair_report(make(spark, [])).collect() == [] == repair_conversations(make(spark, [])).collect()
