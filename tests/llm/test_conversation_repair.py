import itertools
import random
from functools import lru_cache

from pyspark.sql import functions as F

from cardwatch.llm.conversation_repair import apply_audit, cheapest_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(turns):
    """The cheapest repair by trying every edit at every place, two inserts in a row at most."""

    @lru_cache(None)
    def best(i, last, inserts):
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def go_on(cost, edit, rest):
            if rest:
                options.append((cost + rest[0], edit + rest[1]))

        if i < len(turns):
            turn = turns[i]
            go_on(2, "D", best(i + 1, last, 0))
            for role in {"": "su", "s": "u", "u": "a", "a": "u"}[last] if turn != "d" else "":
                stay = 5 * turn.isupper()
                if turn.lower() == role:
                    go_on(stay, "K", best(i + 1, role, 0))
                if role != "s":
                    go_on(stay + 1, "R", best(i + 1, role, 0))
        if inserts < 2:
            role = "a" if last == "u" else "u"
            go_on(5, "I", best(i, role, inserts + 1))
        return min(options) if options else None

    return best(0, "", 0)


def test_repairs_are_the_cheapest_and_first():
    for n in range(5):
        for turns in itertools.product("uasxdUS", repeat=n):
            assert cheapest_repair("".join(turns)) == brute_force("".join(turns)), turns
    rng = random.Random(8)
    for _ in range(500):
        turns = "".join(rng.choice("uauauausxdUA") for _ in range(rng.randint(5, 40)))
        assert cheapest_repair(turns) == brute_force(turns), turns


def test_a_very_long_conversation():
    turns = "s" + "ua" * 3000
    assert cheapest_repair(turns) == (0, "K" * 6001)
    assert cheapest_repair(turns[:3001] + "d" + turns[3001:]) == (2, "K" * 3001 + "D" + "K" * 3000)


def test_odd_rows(spark):
    """Made-up turns: nulls, blanks, repeats, equal numbers, an unknown role, a cut text."""
    rows = [(1, None, "user", "Hi."), (1, 4, None, "Yes!"), (1, 4, "user", "\t "), (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "no end")]
    rows += [(3, None, None, None), (None, 1, "user", "lost"), (4, 1, "user", "long. " * 60_000), (4, 2, "assistant", "Ok. ")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("cost", F.lit("clash")).withColumn("audit", F.lit(1))
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    facts = lambda r: (r.n_turns, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert facts(got[1]) == (3, 0, 1, 0, 0, 2, 3, "KRD")
    assert [tuple(t) for t in got[1].turns] == [("user", "Hi."), ("assistant", "Yes!")]
    assert facts(got[2]) == (3, 2, 0, 1, 1, 1, 6, "DDD")
    assert facts(got[3]) == (1, 0, 1, 0, 0, 0, 2, "D") and got[3].turns == []
    assert facts(got[4])[2:] == (0, 0, 0, 0, 0, "KK") and len(got[4].turns[0].text) == 360_000
    assert repair_conversations(turns.limit(0)).collect() == []


def test_inserted_turns_are_empty():
    assert apply_audit("KIKK", [("user", "a"), ("user", "b"), ("assistant", "c")]) == [("user", "a"), ("assistant", ""), ("user", "b"), ("assistant", "c")]
