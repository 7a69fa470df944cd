"""The cheapest repair of a conversation, against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import random

from kiln.llm.conversations import (ENDS, NEXT, START, arcs, auction, cheapest_edits, conversation_repairs,
                                    ordered_turns, repair_plans, repaired_turns)


def least(letters, state=START, inserted=0):
    """(cost, edits) by trying every edit, at most three inserts between two turns."""
    if not letters:
        return 2 * len(ENDS[state]), ENDS[state]
    tries = []
    for edit, cost, then, used in arcs(letters[0], state):
        if used or inserted < 3:
            more, edits = least(letters[1:] if used else letters, then, 0 if used else inserted + 1)
            tries.append((cost + more, edit + edits))
    return min(tries)


def test_auction_finds_the_first_of_the_cheapest_repairs():
    auction.cache_clear()
    rng = random.Random(3)
    cases = ["", *"abcdefghijkl", *map("".join, itertools.product("adgejl", repeat=3))]
    cases += ["".join(rng.choices("abcdefghijkl", k=rng.randint(4, 6))) for _ in range(60)]
    for letters in cases:
        cost, edits = cheapest_edits([letters])
        assert (cost, "".join(edits)) == least(letters), letters


def test_cost_of_long_conversations():
    """Against the least cost by role expected next, turn after turn."""
    rng = random.Random(4)
    for length in (50, 1000):
        letters = "".join(rng.choices("abcdefghijkl", k=length))
        costs = {START: 0}
        for letter in letters:
            for state in [START, *NEXT] * 3:
                for _, cost, then, used in arcs(None, state):
                    if state in costs:
                        costs[then] = min(costs.get(then, 10**9), costs[state] + cost)
            steps = [(then, costs[s] + cost) for s in costs for _, cost, then, used in arcs(letter, s) if used]
            costs = {then: min(c for t, c in steps if t == then) for then, _ in steps}
        expected = min(cost + 2 * len(ENDS[state]) for state, cost in costs.items())
        for cut in (length, 7):
            cost, edits = cheapest_edits([letters[i:i + cut] for i in range(0, length, cut)])
            assert cost == expected
            assert sum(len(e.replace("I", "")) for e in edits) == length


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_text(spark):
    """Conversations made up for this test."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "Because"), (2, 4, "user", " \t\n"),
        (3, None, None, None), (3, None, "assistant", ""),
        (4, 5, "tool", "42."), (4, 6, "assistant", "It is 42. "),
        (None, 1, "user", "Lost?"), (None, 2, "assistant", "Found."),
    ]
    turns = spark.createDataFrame([(*r, 7, "x") for r in rows],
                                  "conv_id long, turn long, role string, text string, index int, start string")
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_repairs(turns).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 1, 1, 1, 1, 7, "KDKD", sha("user:Why?", "assistant:Because")),
        3: (0, 2, 0, 0, 1, 6, "DD", sha("")),
        4: (0, 0, 0, 0, 1, 2, "RK", sha("user:42.", "assistant:It is 42. ")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Lost?", "assistant:Found.")),
    }
    assert conversation_repairs(turns.limit(0)).collect() == []


def test_inserted_turns_are_written(spark):
    """A conversation made up for this test, longer than one block of letters."""
    rows = [(9, i, "user", f"Question {i}?") for i in range(5000)]
    ordered = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    plans = repair_plans(ordered)
    plan = plans.first()
    assert (plan["illegal"], plan["gaps"], len(plan["edits"])) == (4999, 0, 2)
    turns = [tuple(r) for r in repaired_turns(ordered, plans).orderBy("place").collect()]
    assert "".join(t[2] for t in turns) == plan["audit"].replace("D", "")
    assert [t[3] for t in turns] == ["user", "assistant"] * (len(turns) // 2)
    assert all((t[4] == "") == (t[2] == "I") for t in turns)
