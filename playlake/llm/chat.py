"""Repair the roles of chat turns at minimum cost, then render them.

A legal conversation has at most one system turn, at its start, then user and
assistant turns in alternation, and ends with the assistant.  Each turn keeps
its role or gets another, and is appended, merged into the turn before it, or
preceded by an empty turn.  Dynamic programming over the last role finds the
cheapest way.

Turns are sorted over all conversations, so a very long one is spread over
several tasks.  What a stretch of turns costs from each role it can start in
to each role it can end in is a small matrix; the matrices of a conversation
that spans tasks are multiplied (minimum for sum, sum for product) to find the
roles at its seams, and each task then repairs its own turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.session import shared_root

START, SYSTEM, USER, ASSISTANT = range(4)  # the automaton's states: the role of the last turn
ROLES = ("", "system", "user", "assistant")
SPELLINGS = {"system": SYSTEM, "developer": SYSTEM, "user": USER, "human": USER, "prompter": USER,
             "assistant": ASSISTANT, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
INFINITE = float("inf")

MERGE, INSERT, RELABEL, NAME = 1.0, 1.5, 2.0, 0.1  # NAME: give a role to a turn without a known one
TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _steps(state: int, role: int) -> Iterator[tuple[float, int, str, tuple[int, ...]]]:
    """Ways to take a turn of ``role`` in ``state``: cost, new role, action, empty turns before it."""
    for new in (SYSTEM, USER, ASSISTANT):
        cost = 0.0 if new == role else NAME if role == START else RELABEL
        label = "keep" if new == role else "relabel"
        if new == state:
            yield cost + MERGE, new, "merge" if new == role else "relabel, merge", ()
        if new in FOLLOWS[state]:
            yield cost, new, label, ()
        for between in FOLLOWS[state]:
            if new in FOLLOWS[between]:
                yield cost + INSERT, new, label, (between,)


# The cheapest step from each state to each role, for a turn of each role.
BEST = {role: {(state, new): min((s for s in _steps(state, role) if s[1] == new), default=(INFINITE, new, "", ()))
               for state in FOLLOWS for new in (SYSTEM, USER, ASSISTANT)} for role in range(4)}
# Empty turns that a conversation needs after its last one, and their cost.
ENDS_WITH = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}
ENDING = {state: len(empty) * INSERT for state, empty in ENDS_WITH.items()}


def stretch_costs(roles: Iterable[int]) -> list[list[float]]:
    """Least cost of a stretch of turns from each state to each state."""
    costs = [[0.0 if a == b else INFINITE for b in range(4)] for a in range(4)]
    for role in roles:
        best = BEST[role]
        costs = [[INFINITE] + [min(row[s] + best[s, new][0] for s in range(4)) for new in (1, 2, 3)] for row in costs]
    return costs


def repair(roles: list[int], start: int = START, end: int | None = None) -> list[tuple[int, str, tuple[int, ...]]]:
    """Per turn its new role, the action and the empty turns put before it.
    ``end`` fixes the last role of a stretch whose conversation goes on."""
    costs, back = [INFINITE] * 4, []
    costs[start] = 0.0
    for role in roles:
        best, came, new_costs = BEST[role], [0] * 4, [INFINITE] * 4
        for new in (SYSTEM, USER, ASSISTANT):
            new_costs[new], came[new] = min((costs[s] + best[s, new][0], s) for s in range(4))
        costs = new_costs
        back.append(came)
    state = end if end is not None else min(range(4), key=lambda s: (costs[s] + ENDING[s], s))
    out = []
    for role, came in zip(reversed(roles), reversed(back)):
        before = came[state]
        _, _, action, empty = BEST[role][before, state]
        out.append((state, action, empty))
        state = before
    return out[::-1]


def seams(stretches: list[tuple[int, list[list[float]]]]) -> dict[int, tuple[int, int | None]]:
    """(first state, last state) for each stretch of one conversation, given
    (partition, costs) in order; the last stretch is free to end as it likes."""
    ahead = [[ENDING[s] for s in range(4)]]  # least cost from a state to the end
    for _, costs in reversed(stretches):
        ahead.append([min(costs[s][t] + ahead[-1][t] for t in range(4)) for s in range(4)])
    ahead.reverse()
    state, out = START, {}
    for i, (partition, costs) in enumerate(stretches):
        last = i == len(stretches) - 1
        after = min(range(4), key=lambda t: (costs[state][t] + ahead[i + 1][t], t))
        out[partition] = (state, None if last else after)
        state = after
    return out


def repair_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Legal conversations from ``turns`` (conv_id, turn, role, text), one row per turn.

    ``conv_id``, ``turn`` as given, ``piece`` (order of the pieces of one
    given turn), ``role``, ``action`` and ``rendered``.  A conversation's
    training text is its ``rendered`` in order of turn (nulls last), ``seq``
    and ``piece``.  Merged turns continue the text before them: their opening
    is left out, and the turn before them is not closed.

    Unknown and null roles take whichever role fits.  Turns of one number
    follow each other by role and text, rows that repeat stay.  Null texts are
    empty.  Turns without a conversation id form one conversation.
    """
    shared_root(turns.sparkSession)
    known = F.create_map(*[F.lit(x) for pair in SPELLINGS.items() for x in pair])
    order = [F.col("conv_id").asc_nulls_last(), F.col("turn").asc_nulls_last(), "state", "text", "tie"]
    # Stored, so that both passes see the same stretches.
    stored = turns.select("conv_id", "turn", F.coalesce(F.element_at(known, F.lower(F.trim("role"))), F.lit(START)).alias("state"),
                          F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("tie")) \
        .orderBy(*order).withColumn("part", F.spark_partition_id()).withColumn("seq", F.monotonically_increasing_id()) \
        .drop("tie").checkpoint()

    # Only the first and the last conversation of a partition can go on in another one.
    ends = stored.groupBy("part").agg(F.min_by(F.struct("conv_id"), "seq").alias("a"), F.max_by(F.struct("conv_id"), "seq").alias("b")) \
        .orderBy("part").collect()
    spanning = {x for (_, _, b), (_, a, _) in zip(ends, ends[1:]) if a == b for x in [a.conv_id]}
    found: dict[object, list] = {}
    if spanning:
        is_spanning = F.col("conv_id").isin([x for x in spanning if x is not None])
        if None in spanning:
            is_spanning = is_spanning | F.col("conv_id").isNull()
        kind = turns.schema["conv_id"].dataType.simpleString()
        costs = stored.filter(is_spanning).select("part", "conv_id", "state").mapInArrow(
            _cost_batches, f"part int, conv_id {kind}, costs array<double>").collect()
        for part, conv_id, flat in sorted(costs, key=lambda r: r.part):
            found.setdefault(conv_id, []).append((part, [flat[i:i + 4] for i in range(0, 16, 4)]))
    borders = {(part, conv_id): border for conv_id, parts in found.items() for part, border in seams(parts).items()}
    opening, _, closing = template.partition("{text}")

    def pieces(part: int, conv_id: object, stretch: pa.Table) -> Iterator[tuple[int, int, str, str, str]]:
        """(row, piece, role, action, rendered) of one conversation's turns in this partition."""
        start, end = borders.get((part, conv_id), (START, None))
        steps = repair(stretch["state"].to_pylist(), start, end)
        before = closing if start != START else ""
        for row, (text, (role, action, empty)) in enumerate(zip(stretch["text"].to_pylist(), steps)):
            for piece, between in enumerate(empty):
                yield row, piece, ROLES[between], "insert", before + opening.format(role=ROLES[between])
                before = closing
            merged = action.endswith("merge")
            last = end is None and row == len(steps) - 1
            missing = ENDS_WITH[role] if last else ()
            yield (row, len(empty), ROLES[role], action, ("\n" if merged else before + opening.format(role=ROLES[role])) + text
                   + (closing if last and not missing else ""))
            before = closing
            for piece, role in enumerate(missing, len(empty) + 1):
                yield (row, piece, ROLES[role], "insert", before + opening.format(role=ROLES[role])
                       + (closing if role == ASSISTANT else ""))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, conv_id, stretch in _stretches(batches):
            row, piece, role, action, rendered = zip(*pieces(part, conv_id, stretch))
            given = stretch.select(["conv_id", "turn", "seq"]).take(pa.array(row)).combine_chunks().to_batches()[0]
            yield pa.record_batch([*given.columns, pa.array(piece, pa.int32()), pa.array(role), pa.array(action),
                                   pa.array(rendered)], names=[*given.schema.names, "piece", "role", "action", "rendered"])

    kinds = [turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]
    return stored.mapInArrow(write, f"conv_id {kinds[0]}, turn {kinds[1]}, seq long, piece int, role string, "
                                    "action string, rendered string")


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, object, pa.Table]]:
    """(partition, conversation, turns) for each run of turns of one conversation."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if rest is not None:
            rows = pa.concat_tables([rest, rows])
        at = 0
        for (part, conv_id), run in groupby(zip(rows["part"].to_pylist(), rows["conv_id"].to_pylist())):
            length = sum(1 for _ in run)
            if at + length < rows.num_rows:
                yield part, conv_id, rows.slice(at, length)
            else:
                rest = rows.slice(at)
            at += length
    if rest is not None and rest.num_rows:
        yield rest["part"][0].as_py(), rest["conv_id"][0].as_py(), rest


def _cost_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, conv_id, stretch in _stretches(batches):
        flat = [x for row in stretch_costs(stretch["state"].to_pylist()) for x in row]
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([conv_id], stretch["conv_id"].type), pa.array([flat])],
                              names=["part", "conv_id", "costs"])
