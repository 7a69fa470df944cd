"""Cheapest repair of conversations whose turns are damaged.

A conversation should read ``(system? (user assistant)+)?``. Edits keep, delete or
re-role a turn or insert an empty one; the cheapest series of edits is a shortest path
over (turns read, role expected next). Paths are found by the auction algorithm: a
path grows along arcs that its node prices make tight, and shrinks while it raises
the price of a node it is stuck at. All shortest paths then consist of tight
arcs, and the one whose letters sort first is traced.

Only one letter a turn is gathered per conversation. The texts are never
grouped: they are sorted, and edited as they stream by.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.texts import stored
from kiln.operators.relational import with_consecutive_index

SPACE = " \t\n\x0b\x0c\r"
ROLES = "sua"  # first letters of system, user and assistant; others follow as one more role
SOUND, CUT_OFF, USELESS = range(3)

DELETE, REROLE, INSERT, CUT_OFF_KEPT = 3, 2, 2, 1
#: What is expected after nothing, a system, a user and an assistant turn: the role and the state it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
#: The cheapest end from each state: the letters of what is inserted.
ENDS = ("", "II", "I", "")

_ROLE_OF_LETTER = {ord("a") + i: (ROLES + "?")[i // 3] for i in range(12)}
_NAMES = {"u": "user", "a": "assistant"}
#: The edits that belong to each turn: inserts before it, its own, and inserts at the very end.
_EDITS_OF_TURN = re.compile("I*[DKR](?:I+$)?")

_BLOCK = 4096  # turns whose letters are gathered together
_STRETCH = 8  # turns per auction

PLANS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
         "audit string, edits array<struct<start: long, letters: string>>")
_PLAN_COLUMNS = pa.schema(
    [("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
     ("audit", pa.string()), ("edits", pa.list_(pa.struct([("start", pa.int64()), ("letters", pa.string())])))])
TURNS = "conv_id long, place long, edit string, role string, text string"


def turn_letter(role: Column, fault: Column) -> Column:
    """One letter from a to l for the role and the state of a turn."""
    first = F.substring(role, 1, 1)
    number = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    return F.char(F.lit(ord("a")) + 3 * number + fault)


def arcs(letter: str | None, state: int) -> list[tuple[str, int, int, bool]]:
    """(edit, cost, next state, turn is used up) by letter; without a turn only inserts."""
    role, then = NEXT[state]
    insert = ("I", INSERT, then, False)
    if letter is None:
        return [insert]
    number, fault = divmod(ord(letter) - ord("a"), 3)
    out = [("D", DELETE, state, True), insert]
    if fault == USELESS:
        return out
    extra = CUT_OFF_KEPT if fault == CUT_OFF else 0
    own = (ROLES + "?")[number]
    if own == role:
        out.append(("K", extra, then, True))
    elif own == "s" and state == START:
        out.append(("K", extra, SYSTEM, True))
    return [*out, ("R", REROLE + extra, then, True)]


@lru_cache(maxsize=1 << 16)
def auction(letters: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Cheapest way through some turns from each state, given the cost of going on ``after`` them.

    Returns the costs and, per state, the edits whose letters sort first among the
    cheapest, with the state they lead to.
    """
    last = 4 * len(letters)
    lanes = [[(edit, cost, node - node % 4 + 4 * used + to) for edit, cost, to, used in arcs(letters[node // 4], node % 4)]
             for node in range(last)]
    price = [min(after)] * last + list(after)  # too low at first, never too high
    for origin in range(4):
        path = [origin]
        while (node := path[-1]) < last:
            cost, to = min((cost + price[to], to) for _, cost, to in lanes[node])
            if price[node] < cost:
                price[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)

    def first(node: int, dead: set[int]) -> tuple[str, int] | None:
        # Nodes off the cheapest paths may look tight; ``dead`` remembers those that lead nowhere.
        if node >= last:
            return "", node - last
        for edit, cost, to in lanes[node]:
            if price[node] == cost + price[to] and to not in dead and (found := first(to, dead)):
                return edit + found[0], found[1]
        dead.add(node)
        return None

    return tuple(price[:4]), tuple(first(origin, set()) for origin in range(4))


def cheapest_edits(blocks: Sequence[str]) -> tuple[int, list[str]]:
    """The least cost of repairing a conversation, and the edits for each block of its letters."""
    after, spent, ways = tuple(INSERT * len(end) for end in ENDS), 0, []
    for number, block in reversed(list(enumerate(blocks))):
        for start in reversed(range(0, len(block), _STRETCH)):
            after, way = auction(block[start:start + _STRETCH], after)
            ways.append((number, way))
            least = min(after)
            spent, after = spent + least, tuple(cost - least for cost in after)
    state, edits = START, [[] for _ in blocks]
    for number, way in reversed(ways):
        letters, state = way[state]
        edits[number].append(letters)
    edits[-1].append(ENDS[state])
    return spent + after[START], ["".join(letters) for letters in edits]


def _plan(conv: int | None, blocks: Iterable[tuple]) -> dict:
    """The repair of one conversation from its blocks in order."""
    _, starts, letters, first, last, turns, blank, duplicate, truncated = zip(*blocks)
    cost, edits = cheapest_edits(letters)
    roles = "".join(letters).translate(_ROLE_OF_LETTER)
    known = [b for b in zip(first, last, turns) if b[2]]
    shared = sum(a[1] == b[0] for a, b in pairwise(known))  # turn numbers that two blocks count
    gaps = known[-1][1] - known[0][0] + 1 - sum(b[2] for b in known) + shared if known else 0
    return {"conv_id": conv, "gaps": gaps, "blank": sum(blank), "duplicate": sum(duplicate),
            "truncated": sum(truncated), "illegal": len(roles) - 1 - sum(map(roles.count, ("su", "ua", "au"))),
            "cost": cost, "audit": "".join(edits),
            "edits": [{"start": s, "letters": e} for s, e in zip(starts, edits)]}


def ordered_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(index, conv_id, turn, role, text), numbered in order of conversation, turn, role and text.

    A null role or text counts as one space. Null turns come first.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(" ")).alias(name)

    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        filled("role"), filled("text"))
    return stored(with_consecutive_index(rows, ["conv_id", "turn", "role", "text"]), "turns")


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`ordered_turns`: its faults and its cheapest edits.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    the turns whose first fault it is; ``illegal`` neighbours whose roles don't
    follow each other. ``audit`` has one letter per edit: K keep, R re-role, D delete, I insert;
    ``edits`` the same by block of turns. Turns without a conversation id form one conversation.
    """
    bare = F.rtrim("text", F.lit(SPACE))
    same = F.sha2(F.concat_ws("\n", F.hex("role"), "text"), 256)
    firsts = turns.groupBy("conv_id", same.alias("same")).agg(F.min("index").alias("index"))
    faults = turns.select(
        "index", "conv_id", "turn", F.substring("role", 1, 1).alias("role"), (bare == "").alias("blank"),
        (~F.substring(bare, -1, 1).isin(".", "!", "?")).alias("open"),
    ).join(firsts.select("index", F.lit(True).alias("first")), "index", "left")
    again = ~F.col("blank") & F.col("first").isNull()
    cut_off = ~F.col("blank") & F.col("first").isNotNull() & F.col("open")
    fault = F.when(F.col("blank") | again, USELESS).when(cut_off, CUT_OFF).otherwise(SOUND)
    letter = F.struct("index", turn_letter(F.col("role"), fault).alias("letter"))
    blocks = faults.groupBy("conv_id", F.floor(F.col("index") / _BLOCK).alias("block")).agg(
        F.min("index").alias("start"),
        F.array_join(F.transform(F.array_sort(F.collect_list(letter)), lambda x: x["letter"]), "").alias("letters"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        F.size(F.collect_set("turn")).alias("turns"),
        F.count_if("blank").alias("blank"), F.count_if(again).alias("duplicate"), F.count_if(cut_off).alias("truncated"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        plans = (_plan(conv, blocks) for conv, blocks in groupby(rows, itemgetter(0)))
        while some := list(islice(plans, 5000)):
            yield pa.RecordBatch.from_pylist(some, _PLAN_COLUMNS)

    return stored(blocks.drop("block").repartition("conv_id").sortWithinPartitions("conv_id", "start")
                  .mapInArrow(run, PLANS), "repairs")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The edited turns: (conv_id, place, edit, role, text), place counting from 0.

    The rows of a conversation follow each other in order within one partition.
    Texts pass through one at a time, however long the conversation is.
    """
    edits = plans.select("conv_id", F.explode("edits").alias("e")).select(
        "conv_id", F.col("e.start").alias("index"), F.lit(0).alias("kind"), F.lit("").alias("role"),
        F.col("e.letters").alias("text"))
    rows = edits.unionByName(turns.select("conv_id", "index", F.lit(1).alias("kind"), "role", "text"))

    def edited(rows: Iterable[tuple]) -> Iterator[tuple]:
        conv, state, place, edits = object(), START, 0, iter(())
        for owner, _, kind, role, text in rows:
            if kind == 0:
                if owner != conv:
                    conv, state, place = owner, START, 0
                edits = iter(_EDITS_OF_TURN.findall(text))
                continue
            for edit in next(edits):
                if edit == "D":
                    continue
                expected, then = NEXT[state]
                kept = edit == "K"
                yield (conv, place, edit, role if kept else _NAMES[expected], "" if edit == "I" else text)
                state, place = SYSTEM if kept and role[0] == "s" else then, place + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = edited(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*some), [pa.int64()] * 2 + [pa.string()] * 3)],
                names=["conv_id", "place", "edit", "role", "text"])

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "index", "kind")
            .select("conv_id", "index", "kind", "role", "text").mapInArrow(run, TURNS))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) over the lines ``role:text`` of :func:`repaired_turns`, in constant memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for owner, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = owner, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield rows(done)
        if digest:
            yield rows([(conv, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()),
                                           pa.array([d for _, d in done], pa.string())], names=["conv_id", "sha256"])

    return turns.select("conv_id", "place", "role", "text").mapInArrow(run, "conv_id long, sha256 string")


def conversation_repairs(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults, cheapest edits and the digest of the repaired text, one row per conversation.

    Conversations of which nothing is left have the digest of an empty text.
    """
    ordered = ordered_turns(turns, id_col)
    plans = repair_plans(ordered)
    digests = conversation_digests(repaired_turns(ordered, plans)).withColumnRenamed("conv_id", "owner")
    return plans.drop("edits").join(digests, F.col("conv_id").eqNullSafe(F.col("owner")), "left").select(
        *[c for c in plans.columns if c != "edits"],
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
