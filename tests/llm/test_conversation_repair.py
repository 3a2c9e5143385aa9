"""Repair of chat logs against every possible edit, on turns invented for the tests."""

import random
import re
from itertools import product

from shopfloor.llm import conversation_repair as C

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, place_ string"


def cheapest(turns):
    """Tries all edits of up to three turns: (initial, fault) each."""
    best = None
    for letters in product("KRD", repeat=len(turns)):
        if any(x != "D" and f in ("blank", "duplicate") for x, (_, f) in zip(letters, turns)):
            continue
        base = sum({"K": 0, "R": 2, "D": 3}[x] + (x != "D" and f == "truncated") for x, (_, f) in zip(letters, turns))
        roles = product(*({"K": [r], "R": ["u", "a"], "D": [""]}[x] for x, (r, _) in zip(letters, turns)))
        for chosen, gaps in product(roles, product(("", "u", "a", "ua", "au"), repeat=len(turns) + 1)):
            if SOUND.fullmatch("".join(g + c for g, c in zip(gaps, (*chosen, "")))):
                audit = "".join("I" * len(g) + x for g, x in zip(gaps, (*letters, "")))
                way = base + 2 * sum(map(len, gaps)), audit
                best = min(best or way, way)
    return best


def test_every_edit_of_short_logs():
    rng = random.Random(3)
    for _ in range(150):
        turns = [(rng.choice("suuaax"), rng.choice(["", "", "", "truncated", "blank"])) for _ in range(rng.randint(1, 3))]
        steps = [C.turn_step(*t) for t in turns] + [C.END]
        ends = C.forward(steps, C.START)
        end = min(ends, key=ends.get)
        states = [C.START, *C.path(steps, C.START, end)]
        audit = "".join(step[a, b][1] for step, a, b in zip(steps, states, states[1:]))
        assert (ends[end][0], audit) == cheapest(turns), turns


def test_repaired_logs(spark):
    hi, yes = "Hi there.", "Yes."
    logs = {
        1: [(0, "system", "Be kind."), (1, "user", hi), (2, "assistant", yes)],
        2: [(0, "assistant", yes), (4, "user", "Why"), (4, "user", "Why")],
        3: [(None, None, None), (2, "user", "\n \t")],
        4: [(0, "user", hi), (1, "user", "And then?"), (2, "assistant", yes)],
    }
    rows = [(c, *t, "x") for c, log in logs.items() for t in log] + [(None, 1, "user", hi, "x")]
    repaired = C.repair(spark.createDataFrame(rows, SCHEMA).repartition(3)).cache()
    got = {r.conv_id: r for r in C.report(repaired).collect()}
    look = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.chat)
    assert look(got[1]) == (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hi there.\nassistant:Yes.")
    assert look(got[2]) == (3, 0, 1, 1, 1, 8, "IKDD", "user:\nassistant:Yes.")
    assert look(got[3]) == (0, 2, 0, 0, 1, 6, "DD", "")
    assert look(got[4]) == (0, 0, 0, 0, 1, 2, "KIKK", "user:Hi there.\nassistant:\nuser:And then?\nassistant:Yes.")
    assert C.report(C.repair(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_long_log_in_many_chunks(spark, monkeypatch):
    rng = random.Random(5)
    turns = [(rng.choice(["user", "assistant"]), f"{i}" + rng.choice([".", "", "?"])) for i in range(700)]
    log = spark.createDataFrame([(1, i, *t, "") for i, t in enumerate(turns)], SCHEMA)
    whole = C.report(C.repair(log)).first()
    monkeypatch.setattr(C, "CHUNK_BITS", 4)
    cut = C.repair(log)
    assert cut.select("chunk").distinct().count() > 40
    assert C.report(cut).first() == whole and len(whole.audit) >= 700
