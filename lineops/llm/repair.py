"""Conversation repair: the cheapest edits that make every conversation alternate between user and assistant.

A repaired conversation is empty, or a system turn if there is one, then user and assistant in turn, ending with
the assistant. The edits are found by depth-first branch and bound.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off costs unless it is deleted.
TRUNCATED = 5
#: Where a conversation stands: the last role so far. Only the start and an assistant's turn may end it.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = START, ASSISTANT
#: Turns that are searched at once, as the search grows with their square; longer conversations go block by block.
BLOCK = 16
BLANKS = " \t\n\x0b\x0c\r"


def _turns(code: str, state: int) -> Iterator[tuple[int, str, int]]:
    """The edits of one turn as cost, edit and next state. See ``turn_code`` for the codes."""
    yield COST[DELETE], DELETE, state
    if code != "x":
        extra, role = TRUNCATED * code.isupper(), code.lower()
        wanted = ASSISTANT if state == USER else USER
        if role == "ua"[wanted == ASSISTANT]:
            yield extra, KEEP, wanted
        else:
            yield extra + COST[REROLE], REROLE, wanted
            if role == "s" and state == START:
                yield extra, KEEP, SYSTEM


@lru_cache(1 << 16)
def search(codes: str, starts: tuple[tuple[int, int], ...] = ((START, 0),), last: bool = True) -> dict[int, tuple[int, int, str]]:
    """The cheapest edits of the turns ``codes``: end state -> cost, number of the start, edits.

    ``starts`` are the states and costs from which the search may begin, the one with the least edits first.
    Ties go to the edits that come first in ASCII order. With ``last`` the conversation must end here, and only the
    best way is returned; otherwise the best one to each state that may still become part of it.

    Nodes are taken from a stack. A node is dropped if the same turn and state were reached by a cheaper or equally
    cheap and earlier way, or if its cost and the least that the remaining turns can cost exceed the best whole way.
    """
    least = [0] * (len(codes) + 1)
    for i in range(len(codes) - 1, -1, -1):
        least[i] = least[i + 1] + (0 if codes[i] in "sua" else COST[REROLE] if codes[i] == "o" else COST[DELETE])
    # With a user's and an assistant's turn inserted, every state leads to every other.
    slack = 0 if last else 2 * COST[INSERT]
    reached, best = {}, None
    stack = [(0, state, (cost, number, "")) for number, (state, cost) in enumerate(starts)]
    while stack:
        i, state, way = stack.pop()
        if (best is not None and way[0] + least[i] > best + slack) or reached.get((i, state), (way[0] + 1,)) <= way:
            continue
        reached[i, state] = way
        cost, number, edits = way
        if i == len(codes) and (state in ENDS or not last):
            best = cost if best is None else min(best, cost)
        steps = []
        if i < len(codes):
            steps = [(i + 1, to, (cost + more, number, edits + edit)) for more, edit, to in _turns(codes[i], state)]
        if i < len(codes) or last:
            steps.append((i, ASSISTANT if state == USER else USER, (cost + COST[INSERT], number, edits + INSERT)))
        stack += sorted(steps, key=lambda s: (s[2][0] + least[s[0]], -s[0]), reverse=True)
    ways = {state: way for (i, state), way in reached.items() if i == len(codes) and (state in ENDS or not last)}
    if last:
        state = min(ways, key=ways.get)
        return {state: ways[state]}
    return {state: way for state, way in ways.items() if way[0] <= best + slack}


def _edited(rows: list[tuple], edits: str, state: int) -> tuple[list[tuple], int]:
    """The first of ``rows(turn, role, text, fault, code)`` after ``edits``, and the state after them.

    Gives turn, role, text, fault, edit and new role, which is null for deleted turns.
    """
    out, rest = [], iter(rows)
    for edit in edits:
        wanted = ASSISTANT if state == USER else USER
        name = "assistant" if wanted == ASSISTANT else "user"
        if edit == INSERT:
            out.append((None, None, "", None, edit, name))
            state = wanted
            continue
        turn, role, text, fault, code = next(rest)
        if edit == KEEP:
            name, wanted = role, SYSTEM if code in "sS" else wanted
        out.append((turn, role, text, fault, edit, None if edit == DELETE else name))
        state = state if edit == DELETE else wanted
    return out, state


def repaired_turns(rows: Iterable[tuple], block: int = BLOCK) -> Iterator[tuple]:
    """The edited turns of one conversation, from ``rows(turn, role, text, fault, code)`` in order; see ``_edited``.

    After each block up to four ways go on, one for each state. The edits that all of them begin with are settled
    and their turns returned, so of a very long conversation only the last blocks are held.
    """
    rows, open_turns, state = iter(rows), [], START
    ways = [(START, 0, "")]
    held = list(islice(rows, block))
    while held:
        following = list(islice(rows, block))
        found = search("".join(r[4] for r in held), tuple((at, cost) for at, cost, _ in ways), not following)
        least = min(cost for cost, _, _ in found.values())
        ways = sorted(((at, cost - least, ways[number][2] + edits) for at, (cost, number, edits) in found.items()), key=lambda w: w[2])
        settled = commonprefix([edits for _, _, edits in ways])
        open_turns += held
        out, state = _edited(open_turns, settled, state)
        yield from out
        open_turns = open_turns[len(settled) - settled.count(INSERT):]
        ways = [(at, cost, edits[len(settled):]) for at, cost, edits in ways]
        held = following


def _faults() -> Column:
    """``blank`` or ``truncated`` for turns that say nothing or do not end with a full stop, question or exclamation mark."""
    last = F.substring(F.rtrim(F.col("text"), F.lit(BLANKS)), -1, 1)
    return F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The rows of each conversation after its id, from batches in which they follow one another."""
    rows = (row for batch in batches for first in range(0, len(batch), 1024)
            for row in zip(*(c.to_pylist() for c in batch.slice(first, 1024).columns)))
    for conversation, own in groupby(rows, key=itemgetter(0)):
        yield conversation, (row[1:] for row in own)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 2048)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _marked(rows: Iterable[tuple]) -> Iterator[tuple]:
    """``rows(turn, role, text, fault)`` with repeats marked as duplicates and a code for the search.

    The code is the role's initial, ``o`` for other roles, in upper case if the turn breaks off; ``x`` must be deleted.
    """
    seen = set()
    for turn, role, text, fault in rows:
        said = xxhash.xxh3_128_digest(f"{len(role)} {role}{text}".encode())
        fault = "duplicate" if said in seen and fault != "blank" else fault
        seen.add(said)
        code = "x" if fault in ("blank", "duplicate") else role[:1] if role[:1] in ("s", "u", "a") else "o"
        yield turn, role, text, fault, code.upper() if fault == "truncated" else code


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of ``turns(conv_id, turn, role, text)`` with the cheapest edits that repair each conversation.

    Blank turns and repeats of an earlier role and text are deleted. Other turns are kept, given another role (cost 1)
    or deleted (2), and empty turns inserted (5); a truncated turn that is not deleted costs 5. Of equally cheap
    edits, those first in ASCII order are taken. Rows are ordered by turn, null first, then role and text. Null
    roles and texts count as one blank; rows without a ``conv_id`` are one conversation.

    Columns: ``conv_id, turn, said_by, text, fault, edit, role``. ``said_by`` is the old role, ``role`` the new one,
    null for deleted turns; inserted turns have neither ``turn`` nor ``said_by``. The turns of a conversation follow
    one another in one partition.
    """
    blank = lambda c: F.coalesce(c, F.lit(" "))
    rows = (turns.select("conv_id", "turn", blank(F.col("role")).alias("role"), blank(F.col("text")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("fault", _faults()))
    types = {f.name: f.dataType.simpleString() for f in turns.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([*list(batch.schema)[:2], *((name, pa.string()) for name in ("said_by", "text", "fault", "edit", "role"))])
            own = _by_conversation(chain([batch], batches))
            yield from _batches(((conversation, *turn) for conversation, said in own for turn in repaired_turns(_marked(said))), schema)

    return rows.mapInArrow(run, f"conv_id {types['conv_id']}, turn {types['turn']}, said_by string, text string, "
                                "fault string, edit string, role string")


def _figures(turns: Iterator[tuple]) -> tuple:
    """The figures of one conversation, whose edited turns are read once and not held."""
    faults, edits, said_before, digest, said = Counter(), [], None, hashlib.sha256(), 0
    first = before = None
    different = illegal = cost = 0
    for turn, said_by, text, fault, edit, role in turns:
        edits.append(edit)
        faults[fault] += 1
        cost += COST[edit] + TRUNCATED * (fault == "truncated" and edit != DELETE)
        if edit != INSERT:
            illegal += said_before is not None and said_before[:1] + said_by[:1] not in ("su", "ua", "au")
            said_before = said_by
        if turn is not None and turn != before:
            first, before, different = turn if first is None else first, turn, different + 1
        if role is not None:
            digest.update(f"{'\n' if said else ''}{role}:{text}".encode())
            said += 1
    gaps = 0 if first is None else before - first + 1 - different
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(edits), digest.hexdigest()


def repair_summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, as that returns it.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbouring turns that
    were not system and user, user and assistant, or assistant and user. ``audit`` has the initials of the edits, and
    ``repaired_sha256`` is the digest of the repaired turns, written ``role:text`` and joined by line feeds.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), *((n, pa.int64()) for n in names), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            yield from _batches(((conversation, *_figures(own)) for conversation, own in _by_conversation(chain([batch], batches))), schema)

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conv_id {id_type}, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string")
