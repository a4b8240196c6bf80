"""Conversation repair against a cheapest-first search of all edits. All turns are made up for these tests."""

import hashlib
import heapq
import random
import re

import pytest

from lineops.llm.repair import repair_conversations, repair_summary, repaired_turns, search

SCHEMA = "conv_id long, turn long, role string, text string, edit string, copy int"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def cheapest(codes):
    """Edits by cost, then ASCII order, from a queue of all ways; also the roles they give."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, roles = heapq.heappop(queue)
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        if i == len(codes) and roles[-1:] in ("", "a"):
            return cost, edits, roles
        wanted = "a" if roles[-1:] == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", i, roles + wanted))
        if i < len(codes):
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, roles))
            if codes[i] != "x":
                late = 5 * codes[i].isupper()
                heapq.heappush(queue, (cost + late + 1, edits + "R", i + 1, roles + wanted))
                if codes[i].lower() == wanted or codes[i].lower() == "s" and not roles:
                    heapq.heappush(queue, (cost + late, edits + "K", i + 1, roles + codes[i].lower()))


@pytest.mark.parametrize("letters", ["ua", "suaxo", "suaoxSUAO", "s", "U"])
def test_search_finds_the_cheapest_edits(letters):
    rng = random.Random(letters)
    for _ in range(150):
        codes = "".join(rng.choice(letters) for _ in range(rng.randrange(0, 12)))
        (cost, _, edits), = search(codes).values()
        assert (cost, edits) == cheapest(codes)[:2]


@pytest.mark.parametrize("block", [1, 2, 5, 16])
def test_blocks_give_the_edits_of_one_search(block):
    rng = random.Random(block)
    for n in (0, 1, 7, 16, 17, 90):
        codes = "".join(rng.choice("suuuaaaoxSUAO") for _ in range(n))
        turns = list(repaired_turns([(i, ROLES[c.lower()], str(i), None, c) for i, c in enumerate(codes)], block))
        cost, edits, roles = cheapest(codes)
        assert "".join(t[4] for t in turns) == edits
        assert "".join(t[5][0] for t in turns if t[5] is not None) == roles
        assert [t[0] for t in turns if t[0] is not None] == list(range(n))


def expected(rows):
    """The summary of one conversation by plain lists."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, codes, seen = [], "", set()
    for _, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0d]", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
        code = role[:1] if role[:1] and role[:1] in "sua" else "o"
        codes += "x" if faults[-1] in ("blank", "duplicate") else code.upper() if faults[-1] else code
    cost, edits, roles = cheapest(codes)
    said, given, out = iter(rows), iter(roles), []
    for e in edits:
        row = next(said) if e != "I" else None
        if e != "D":
            name = {"u": "user", "a": "assistant", "s": "system"}[next(given)]
            out.append(f"{row[1] if e == 'K' else name}:{row[2] if row else ''}")
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_summary_equals_plain_lists(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "What?", "and then", " ", "", None, "Fine. \n", "é\x1c", "x" * 50_000 + ".", "Yes. \t"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    chats = {}
    for c in [None, *range(80)]:
        n = rng.randrange(20, 60) if c in (None, 10, 20) else rng.randrange(1, 9)
        chats[c] = [(rng.choice([None, *range(12)]), rng.choice(roles),
                     rng.choice(texts) if rng.random() < 0.5 else f"Made up {rng.random()}.") for _ in range(n)]
    rows = [(c, *turn, "clash", 1) for c, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert repaired.columns == ["conv_id", "turn", "said_by", "text", "fault", "edit", "role"]
    assert {r[0]: tuple(r[1:]) for r in repair_summary(repaired).collect()} == {c: expected(t) for c, t in chats.items()}


def test_no_turns(spark):
    assert repair_summary(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
