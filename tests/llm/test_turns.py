"""Repair of conversations against a search through all edits. All turns are made up."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from chainlens.llm import turns


def by_search(rows: str) -> tuple[int, str]:
    """Cheapest edits by exploring all of them in order of cost, then alphabet."""
    waiting = [(0, "", 0, "")]
    seen = set()
    while waiting:
        cost, audit, i, roles = heapq.heappop(waiting)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = (i, roles[-1:], "s" if roles == "s" else "")
        if (state, cost, audit) in seen:
            continue
        seen.add((state, cost, audit))
        if len(audit) > 2 * len(rows) + 1:
            continue
        steps = [("I", i, r, 5) for r in "ua"]
        if i < len(rows):
            steps.append(("D", i + 1, "", 2))
            if rows[i] != "x":
                late = 5 * rows[i].isupper()
                steps += [("K", i + 1, rows[i].lower(), late)] + [("R", i + 1, r, 1 + late) for r in "ua"]
        for edit, at, role, price in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + price, audit + edit, at, roles + role))


def test_all_short_conversations():
    for n in range(4):
        for rows in itertools.product("suaoxUS", repeat=n):
            rows = "".join(rows)
            assert turns.cheapest_edits(rows) == by_search(rows), rows


def test_random_conversations():
    pick = random.Random(5)
    for _ in range(300):
        rows = "".join(pick.choice("uauauasxoUASO") for _ in range(pick.randrange(4, 9)))
        assert turns.cheapest_edits(rows) == by_search(rows), rows


def test_a_long_conversation_is_repaired_in_a_narrow_band():
    assert turns.cheapest_edits("s" + "ua" * 1000 + "x" + "ua" * 500) == (2, "K" * 2001 + "D" + "K" * 1000)


@pytest.fixture
def rows(spark):
    made_up = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day!"),
        (2, 0, "system", "Be brief."), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", " \t"), (2, 5, "assistant", "So it is."),
        (3, None, None, None), (4, 3, "assistant", "It breaks"), (None, 1, "user", "Lost."),
        (5, 0, "user", "One."), (5, 1, "user", "Two."), (5, None, "tool", "Three.\n"),
    ]
    return spark.createDataFrame([(*r, 9) for r in made_up], "conv_id long, turn long, role string, text string, place int").repartition(4)


def test_report(rows):
    got = {r.conv_id: r for r in turns.repair_report(rows).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {1, 2, 3, 4, 5}
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hello.\nassistant:Good day!"))
    assert tuple(got[2])[1:] == (2, 1, 1, 0, 2, 4, "KKDDK", sha("system:Be brief.\nuser:Why?\nassistant:So it is."))
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 2, "D", sha(""))
    assert tuple(got[4])[1:] == (0, 0, 0, 1, 0, 2, "D", sha(""))
    assert tuple(got[5])[1:] == (0, 0, 0, 0, 2, 3, "DKR", sha("user:One.\nassistant:Two."))


def test_no_turns(spark, rows):
    assert turns.repair_report(rows.where("conv_id = 99")).count() == 0
