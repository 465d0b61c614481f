"""Conversation repair against an exhaustive search; all chat turns are made up for these tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from cardguard.llm import conversations
from cardguard.llm.conversations import cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, id string"


def every_repair(codes: str) -> tuple[int, str]:
    """Try all edits, with up to two inserted turns in each gap, by their definition."""
    best = None
    gaps = list(product(range(3), repeat=len(codes) + 1))
    for ways in product("DKR", repeat=len(codes)):
        for inserted in gaps:
            cost, letters, roles = 5 * sum(inserted), "", ""
            for i, way in enumerate([*ways, ""]):
                for _ in range(inserted[i]):
                    letters, roles = letters + "I", roles + ("a" if roles.endswith("u") else "u")
                if not way:
                    continue
                code = codes[i]
                letters += way
                if way == "D":
                    cost += 2
                    continue
                if code == "x":
                    break
                cost += (way == "R") + 5 * (code in "SUA!")
                roles += code.lower() if way == "K" else "a" if roles.endswith("u") else "u"
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best):
                    best = cost, letters
    return best


def shortest_path(codes: str) -> tuple[int, str]:
    """Cheapest edits place by place, for conversations too long to try everything."""
    paths = {"-": (0, "")}
    for code in [*codes, None]:
        for _ in range(2):
            for state, (c, way) in list(paths.items()):
                to = conversations.DUE[state]
                paths[to] = min(paths.get(to, (9e9, "")), (c + 5, way + "I"))
        if code is None:
            return min(paths[s] for s in "-a" if s in paths)
        after = {}
        for state, (c, way) in paths.items():
            for cost, letter, to in conversations.edits(code, state):
                after[to] = min(after.get(to, (9e9, "")), (c + cost, way + letter))
        paths = after


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4])
def test_search_equals_trying_everything(length):
    rng = random.Random(length)
    for codes in {"".join(rng.choices("suaxUAS?!", k=length)) for _ in range(25)}:
        assert cheapest_edits(codes, "-", "-a") == every_repair(codes), codes


def test_windows_of_long_conversations(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for name in range(30):
        size = rng.choice([1, 5, 47, 48, 49, 95, 96, 97, 150, 400])
        codes = ""
        for turn in range(size):
            role = rng.choices(["user", "assistant", "system", "tool"], [8, 8, 1, 1])[0]
            cut = rng.random() < 0.15
            rows.append((name, turn, role, f"made up {turn}" + ("" if cut else "."), "x"))
            codes += conversations.turn_code(role, "truncated" if cut else "none")
        expected[name] = shortest_path(codes)
    found = repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["conv_id"]: (r["cost"], r["audit"]) for r in found} == expected


def test_faults_gaps_and_text(spark):
    rows = [(1, 0, "system", "Be brief.", "a"), (1, 1, "user", "Hi?", "b"), (1, 1, "user", "Hi?", "c"), (1, 4, "user", "Go on", "d"),
            (1, 5, "assistant", "Fine. ", "e"), (1, None, "user", None, "f"),
            (2, None, None, "Alone.", "g"), (None, 3, "user", "No name.", "h"), (None, 4, "assistant", "Yes.\n", "i")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: r.asDict() for r in repair_report(turns).collect()}
    text = "system:Be brief.\nuser:Hi?\nassistant:Fine. "
    assert found[1] == {"conv_id": 1, "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3, "cost": 6,
                        "audit": "DKKDDK", "repaired_sha256": hashlib.sha256(text.encode()).hexdigest()}
    assert (found[2]["gaps"], found[2]["cost"], found[2]["audit"]) == (0, 2, "D")
    assert (found[None]["cost"], found[None]["audit"]) == (0, "KK")
    kept = repaired_turns(turns).where("conv_id = 1").orderBy("position").collect()
    assert "\n".join(f"{r['role']}:{r['text']}" for r in kept) == text
    assert repair_report(turns.limit(0)).count() == 0
