"""Repair of conversations whose turns are missing, empty, repeated, cut off or given to the wrong speaker.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn, or no turns at all. Its roles spell ``(s?(ua)+)?``. The turns
are aligned with each string of that form, and the cheapest edits win.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strata.llm.common import stored

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
NEVER = 1 << 40
# Longer conversations are aligned in runs of this many turns.
RUN = 16
SPACE = " \t\n\r\v\f"
SPEAKERS = {"u": "user", "a": "assistant"}

Row = tuple[int | None, int | None, str, str]


def shift(d: int) -> int:
    """The least cost of edits that leave ``d`` more turns than there were."""
    return INSERT * d if d > 0 else -DELETE * d


def align(turns: str, goal: str, most: int, last: bool) -> tuple[int, str] | None:
    """The cheapest edits that turn ``turns`` into ``goal``, if they cost at most ``most``.

    Each turn is one letter: its role's initial, in upper case if its text is
    cut off, or ``-`` if it has to go. Edits are named by their initials, and
    of equally cheap ones the first in ASCII order counts. Only diagonals that
    a path of cost ``most`` can touch are filled. Unless this is the ``last``
    run, turns are inserted before others only, which keeps the comparison of
    edits in one run independent of the next.
    """
    n, m = len(turns), len(goal)
    band = [d for d in range(-n, m + 1) if shift(d) + shift(m - n - d) <= most]
    if not band:
        return None
    low, width = band[0], len(band)

    def options(i: int, k: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits at turn ``i`` on diagonal ``k``, with their cost and where they lead."""
        j = i + k + low
        if i < n:
            yield "D", DELETE, i + 1, k - 1
        if j < m:
            if goal[j] != "s" and (i < n or last):
                yield "I", INSERT, i, k + 1
            if i < n and turns[i] != "-":
                cut = CUT_OFF * turns[i].isupper()
                if turns[i].lower() == goal[j]:
                    yield "K", cut, i + 1, k
                if goal[j] != "s":
                    yield "R", REROLE + cut, i + 1, k

    # Diagonals beside the band stay out of reach; index -1 is the one past its end.
    cost = [[NEVER] * (width + 1) for _ in range(n + 1)]
    for i in range(n, -1, -1):
        for k in range(width - 1, -1, -1):
            if 0 <= i + k + low <= m:
                done = i == n and i + k + low == m
                cost[i][k] = 0 if done else min((c + cost[a][b] for _, c, a, b in options(i, k)), default=NEVER)
    if cost[0][-low] > most:
        return None
    i, k, edits = 0, -low, []
    while i < n or i + k + low < m:
        edit, _, i, k = next(o for o in options(i, k) if o[1] + cost[o[2]][o[3]] == cost[i][k])
        edits.append(edit)
    return cost[0][-low], "".join(edits)


@lru_cache(1 << 16)
def run_edits(turns: str, before: str, last: bool) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a run for each role that it may end with.

    ``before`` is the role of the turn left before the run, empty if there is
    none. Goals of every length are tried, the likeliest first, so that the
    best edits so far keep the bands of the others narrow.
    """
    n = len(turns)
    starts = {"": ("s", ""), "s": ("",), "u": ("",), "a": ("",)}[before]
    pair = "au" if before == "u" else "ua"
    goals = {start + (pair * (n + 2))[:k] for start in starts for k in range(2 * n + 3)}
    best: dict[str, tuple[int, str]] = {}
    for goal in sorted(goals, key=lambda g: (shift(len(g) - n), g)):
        role = goal[-1:] or before
        # Dropping all turns and inserting new ones always works, but for a system turn.
        most = best[role][0] if role in best else DELETE * n + INSERT * 2
        found = align(turns, goal, most, last)
        if found and (role not in best or found < best[role]):
            best[role] = found
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a conversation sound."""
    runs = [turns[i : i + RUN] for i in range(0, len(turns), RUN)]
    ahead = [{"": 0, "a": 0}]
    for i in range(len(runs) - 1, 0, -1):
        ahead.append({
            before: min(
                (c + ahead[-1].get(role, NEVER) for role, (c, _) in run_edits(runs[i], before, i == len(runs) - 1).items()),
                default=NEVER,
            )
            for before in ("", "s", "u", "a")
        })
    role, total, edits = "", 0, []
    for i, run in enumerate(runs):
        rest = ahead[len(runs) - 1 - i]
        found = run_edits(run, role, i == len(runs) - 1)
        _, audit, role = min((c + rest.get(r, NEVER), audit, r) for r, (c, audit) in found.items())
        total += found[role][0]
        edits.append(audit)
    return total, "".join(edits)


def in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns together in one partition, by turn."""
    first = [c for c in turns.columns if c not in ("turn", "role", "text")]
    return turns.repartition("conv_id").sortWithinPartitions(*first, "turn", "role", "text")


def turn_columns(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text)


def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(i, 256).columns))


def packed(rows: Iterable[tuple], schema: pa.Schema, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most 4096, or of about ``size`` characters in their last column."""
    part, length = [], 0
    for row in rows:
        part.append(row)
        length += len(row[-1])
        if len(part) == 4096 or length > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part, length = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def audit_one(rows: Iterable[Row]) -> tuple[int, ...]:
    """Faults and edits of one conversation; of its texts only hashes are kept."""
    seen: set[bytes] = set()
    numbers: set[int] = set()
    letters: list[str] = []
    blank = duplicate = truncated = illegal = 0
    before = None
    for _, turn, role, text in rows:
        if turn is not None:
            numbers.add(turn)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        end = text.rstrip(SPACE)[-1:]
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if not end:
            blank, letter = blank + 1, "-"
        elif key in seen:
            duplicate, letter = duplicate + 1, "-"
        elif end not in ".!?":
            truncated, letter = truncated + 1, letter.upper()
        seen.add(key)
        letters.append(letter)
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, blank, duplicate, truncated, illegal, *cheapest_edits("".join(letters))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read. Turns without a number come first, and turns with the same
    number in order of role and text. A NULL text is blank, and a NULL role is
    none of the three. Each turn counts for its first fault only: ``blank``,
    ``duplicate`` (same role and text as an earlier turn) or ``truncated``
    (does not end with a full stop, question mark or exclamation mark).
    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    do not follow each other. ``audit`` has one letter for each edit: Keep,
    Rerole, Delete or Insert. Rows without ``conv_id`` are one conversation.

    Texts pass through in order and are not kept; a conversation takes memory
    for the hashes of its turns.
    """

    counts = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([*[(c, pa.int64()) for c in counts], ("audit", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(stream(batches), itemgetter(0))
        return packed(((conv_id, *audit_one(rows)) for conv_id, rows in conversations), schema)

    return in_order(turn_columns(turns)).mapInArrow(run, from_arrow_schema(schema))


def repair_one(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply edits to one conversation; the first row holds them, the others follow in order."""
    conv_id, _, _, _, edits = next(rows)
    place, before = 0, ""
    for edit in edits:
        turn, role, text = next(rows)[2:] if edit != "I" else (None, "", "")
        if edit == "D":
            continue
        if edit in "IR":
            role = SPEAKERS["a" if before == "u" else "u"]
        yield conv_id, place, edit, turn, role, text
        place, before = place + 1, role[:1]


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply the edits of ``audits`` to the same ``turns``: one row per turn left.

    ``place`` counts from 0, and inserted turns have an empty text and no
    number. The turns of a conversation follow each other in one partition.
    """
    none = F.lit(None).cast("long").alias("turn")
    edits = audits.select("conv_id", F.lit(0).alias("kind"), none, F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = turn_columns(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text")
    schema = pa.schema([
        ("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
        ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
    ])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(stream(batches), itemgetter(0))
        return packed((row for _, rows in conversations for row in repair_one(rows)), schema)

    return in_order(edits.unionByName(rows)).mapInArrow(run, from_arrow_schema(schema))


def conversation_report(turns: DataFrame) -> DataFrame:
    """Audits with ``repaired_sha256``, a hash of the repaired turns as lines of ``role:text``."""
    audits = stored(audit_conversations(turns), "conversation-audits")
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(rows: Iterable[tuple]) -> str:
        sha = hashlib.sha256()
        for i, (_, role, text) in enumerate(rows):
            sha.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
        return sha.hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(((conv_id, digest(rows)) for conv_id, rows in groupby(stream(batches), itemgetter(0))), schema)

    # The repaired turns arrive in order, so they are hashed where they are.
    repaired = repair_conversations(turns, audits).select("conv_id", "role", "text")
    hashes = repaired.mapInArrow(run, from_arrow_schema(schema)).withColumnRenamed("conv_id", "id")
    return audits.join(hashes, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        *audits.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
