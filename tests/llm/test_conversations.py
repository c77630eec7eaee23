"""Conversation repair against plain versions. All turns are made up for the tests."""

import hashlib
import itertools
import random

import pytest

from strata.llm.conversations import RUN, audit_conversations, cheapest_edits, conversation_report, repair_conversations

NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}


def plain_edits(turns):
    """Cheapest edits by the role that the last turn left has, one turn after the other."""

    def inserted(best):
        for _ in range(3):
            for role, (cost, edits) in list(best.items()):
                best[NEXT[role]] = min(best.get(NEXT[role], (1 << 30, "")), (cost + 2, edits + "I"))
        return best

    best = {"": (0, "")}
    for turn in turns:
        new = {}
        for role, (cost, edits) in inserted(best).items():
            options = [(role, cost + 3, edits + "D")]
            if turn != "-":
                options.append((NEXT[role], cost + 2 + turn.isupper(), edits + "R"))
                if turn.lower() == NEXT[role] or (turn.lower() == "s" and role == ""):
                    options.append((turn.lower(), cost + turn.isupper(), edits + "K"))
            for to, *option in options:
                new[to] = min(new.get(to, (1 << 30, "")), tuple(option))
        best = new
    best = inserted(best)
    return min(best.get("", (1 << 30, "")), best["a"])


def test_edits_are_the_cheapest_and_first():
    for n in range(5):
        for turns in map("".join, itertools.product("suaxU-" if n > 3 else "suaxSUAX-", repeat=n)):
            assert cheapest_edits(turns) == plain_edits(turns), turns


@pytest.mark.parametrize("n", [RUN - 1, RUN, RUN + 1, 3 * RUN, 10 * RUN + 3])
def test_edits_of_long_conversations(n):
    rng = random.Random(n)
    for noise in (0.1, 0.4, 1):
        turns = "".join(rng.choice("uaUA-sx") if rng.random() < noise else "ua"[i % 2] for i in range(n))
        assert cheapest_edits(turns) == plain_edits(turns)


def plain_report(turns):
    """Everything about one conversation, written out plainly."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(n, role or "", text or "") for n, role, text in turns]
    numbers = {n for n, _, _ in turns if n is not None}
    faults, seen, letters = {"blank": 0, "duplicate": 0, "truncated": 0}, [], ""
    for _, role, text in turns:
        letter = role[0] if role and role[0] in "sua" else "x"
        full = text.strip(" \t\n\r\v\f")
        fault = "blank" if not full else "duplicate" if (role, text) in seen else "truncated" if full[-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
            letter = letter.upper() if fault == "truncated" else "-"
        letters += letter
        seen.append((role, text))
    pairs = zip(turns, turns[1:])
    cost, audit = plain_edits(letters)
    rest, left = iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)[1:]
        if edit in "IR":
            role = "assistant" if left and left[-1][0] == "u" else "user"
        if edit != "D":
            left.append(f"{role}:{text}")
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *faults.values(),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(left).encode()).hexdigest(),
    )


def conversations():
    rng = random.Random(5)
    made = {1: [(0, "user", None)], 2: [(None, None, "x."), (3, "user", "  \n")], None: [(0, "user", "Hi."), (1, "assistant", "Yes")]}
    for conv in range(3, 60):
        texts = ["Hello.", "Why?", "It is so", "", " \t", "é 🙂!", "word " * 3000 + "."]
        n = rng.choice([1, 2, 5, 8, 40])
        made[conv] = [
            (rng.choice([i, i, i + 2, None]), rng.choice(["user", "assistant", "system", "tool", None]) if rng.random() < 0.3 else ("user", "assistant")[i % 2],
             rng.choice(texts) if rng.random() < 0.5 else f"Turn {i}.")
            for i in range(n)
        ]
    return made


def test_report_equals_a_plain_version(spark):
    made = conversations()
    rows = [(c, *t, "en") for c, turns in made.items() for t in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_report(turns).collect()}
    assert got == {c: plain_report(t) for c, t in made.items()}


def test_repaired_turns_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 0, "user", "Who?"), (1, 2, "user", "Me."), (1, 3, "user", "Me.")], schema)
    left = repair_conversations(turns, audit_conversations(turns)).orderBy("place").collect()
    assert [(r.place, r.edit, r.turn, r.role, r.text) for r in left] == [
        (0, "K", 0, "user", "Who?"), (1, "R", 2, "assistant", "Me."),
    ]
    assert conversation_report(turns.limit(0)).collect() == []
