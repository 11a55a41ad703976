import random
import re

from feedlab.llm.repair import BLOCK, cheapest_edits, repair_conversations

PATTERN = re.compile(r"(s?(ua)+)?")


def all_repairs(turns, budget):
    """Every (cost, edits, roles) within the budget, inserted turns included."""
    cost = {"": 0, "truncated": 5}
    found, stack = [], [(0, "", "", 0)]
    while stack:
        spent, edits, roles, at = stack.pop()
        if spent > budget:
            continue
        stack += [(spent + 5, edits + "I", roles + r, at) for r in "ua"]
        if at == len(turns):
            found.append((spent, edits, roles))
            continue
        initial, fault = turns[at]
        stack.append((spent + 2, edits + "D", roles, at + 1))
        if fault in cost:
            stack.append((spent + cost[fault], edits + "K", roles + (initial or "?"), at + 1))
            stack += [(spent + cost[fault] + 1, edits + "R", roles + r, at + 1) for r in "ua"]
    return found


def test_edits_are_the_cheapest_of_all():
    draw = random.Random(2)
    for _ in range(400):
        turns = [(draw.choice("uuaasx") if draw.random() < 0.95 else "", draw.choice(["", "", "", "truncated", "blank"])) for _ in range(draw.randint(0, 5))]
        assert cheapest_edits(turns) == min(r for r in all_repairs(turns, 2 * len(turns)) if PATTERN.fullmatch(r[2]))[:2]


def test_long_conversations_are_decided_as_a_whole():
    def plain(turns):
        """The same with whole edits as texts instead of digits."""
        best = {"": (0, "")}
        for initial, fault in turns:
            after = {last: (c + 2, e + "D") for last, (c, e) in best.items()}
            for last, (c, e) in best.items():
                for role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
                    if fault != "blank" and (role == initial or role != "s"):
                        new = (c + 5 * (fault == "truncated") + (role != initial), e + ("K" if role == initial else "R"))
                        after[role] = min(after.get(role, new), new)
            best = after
        return min(best[last] for last in ("", "a") if last in best)

    draw = random.Random(4)
    for n in (BLOCK - 1, BLOCK, BLOCK + 1, 2 * BLOCK, 3 * BLOCK + 7):
        for roles in ("ua", "u", "uuas"):
            turns = [(draw.choice(roles), draw.choice(["", "", "truncated", "blank"])) for _ in range(n)]
            assert cheapest_edits(turns) == plain(turns)
    assert cheapest_edits([("u", "")] * 100_001) == (50_002, "D" + "KR" * 50_000)


def test_repaired_conversations(spark):
    # the chats are made up for the test
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "user", "Hello?\n"), (1, 5, "assistant", "Bye"),
        (2, None, None, None), (2, 3, "user", " \t"), (3, 7, "user", "Is it?"), (3, 8, "user", "It is."),
        (None, 1, "assistant", "Yes."), (4, 1, "user", "long " * 100_000 + "."), (4, 2, "assistant", "Same."), (4, 2, "assistant", "Other."),
    ]
    chats = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, cost int")
    found = {r.conv_id: r for r in repair_conversations(chats).collect()}
    assert tuple(found[1])[1:8] == (2, 0, 1, 1, 2, 5, "KKDRD")
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello?\n")]
    assert tuple(found[2])[1:] == (0, 2, 0, 0, 1, 4, "DD", [])
    assert tuple(found[3])[1:8] == (0, 0, 0, 0, 1, 1, "KR") and found[3].repaired[1].role == "assistant"
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 2, "D", [])
    assert found[4].audit == "KDK" and found[4].repaired[1].text == "Same."
    assert repair_conversations(chats.limit(0)).count() == 0
