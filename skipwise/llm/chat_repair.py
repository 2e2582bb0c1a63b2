"""Repair of chat roles at the least cost, and rendering as training text.

A legal conversation opens with an optional system turn, alternates user and
assistant, and ends with the assistant. Turns that break this are merged with the
turn before, given another role, or parted by an inserted empty turn. Dynamic
programming over the states of that automaton finds the cheapest repair.

A stretch of turns acts on the states like a small matrix, and matrices combine, so
a very long conversation is solved in segments on different machines. Segments are cut
by number of rows in sorted order, so repeated or missing turn numbers don't matter.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipwise.session import shared_dir

SEGMENT_TURNS = 1024
#: So much of a text decides its range; the rest only its place within it.
RANGE_CHARS = 100
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Other names for the roles in public chat data.
ROLE_NAMES = {"system": SYSTEM, "developer": SYSTEM, "user": USER, "human": USER, "prompter": USER,
              "assistant": ASSISTANT, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}
MERGE, INSERT, RELABEL, GUESS = 1.0, 3.0, 4.0, 0.5
NEVER = float("inf")
OPEN, CLOSE, JOINT = "<|im_start|>{}\n", "<|im_end|>\n", "\n\n"


def fillers(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns after which ``role`` may follow ``state``."""
    queue = deque([(state, ())])
    while queue:
        at, made = queue.popleft()
        if role in NEXT[at]:
            return made
        if len(made) < 2:
            queue.extend((n, (*made, n)) for n in NEXT[at] if n != SYSTEM)
    return None


def _options(role: int | None) -> list[list[tuple[float, str, tuple[int, ...]]]]:
    """Cheapest way from each state to each other over a turn of ``role``: cost, action, inserted turns."""
    table = []
    for state in range(4):
        row = [(NEVER, "", ())]
        for new in (SYSTEM, USER, ASSISTANT):
            label = GUESS if role is None else RELABEL * (role != new)
            named = "keep" if role == new else "relabel"
            ways = [(label + MERGE, "merge", ())] if state == new else []
            made = fillers(state, new)
            if made is not None:
                ways.append((label + INSERT * len(made), named, made))
            row.append(min(ways, default=(NEVER, "", ()), key=lambda w: w[0]))
        table.append(row)
    return table


OPTIONS = {role: _options(role) for role in (None, SYSTEM, USER, ASSISTANT)}
#: What it costs to end in each state: an empty answer may have to be added.
ENDING = [NEVER if not (m := fillers(s, ASSISTANT)) and s != USER else INSERT * (len(m or ()) + 1) for s in range(4)]
ENDING[ASSISTANT] = 0.0


def role_state(role: str | None) -> int | None:
    return ROLE_NAMES.get((role or "").strip().lower())


def advance(costs: list[float], role: int | None) -> tuple[list[float], list[int]]:
    """Least cost of each state after one more turn, and the state it came from."""
    table = OPTIONS[role]
    came = [min(range(4), key=lambda s: costs[s] + table[s][new][0]) for new in range(4)]
    return [costs[s] + table[s][new][0] for new, s in enumerate(came)], came


def segment_costs(roles: list[int | None]) -> list[float]:
    """Least cost from each state (row) to each state over a stretch of turns."""
    out = []
    for state in range(4):
        costs = [0.0 if s == state else NEVER for s in range(4)]
        for role in roles:
            costs, _ = advance(costs, role)
        out += costs
    return out


def choose_states(segments: list[list[float]]) -> list[tuple[int, int]]:
    """State before and after each segment of a conversation on its cheapest repair."""
    reached = [[0.0, NEVER, NEVER, NEVER]]
    for costs in segments:
        reached.append([min(reached[-1][s] + costs[4 * s + new] for s in range(4)) for new in range(4)])
    after = min(range(4), key=lambda s: reached[-1][s] + ENDING[s])
    out = []
    for before, costs in zip(reached[-2::-1], segments[::-1], strict=True):
        state = min(range(4), key=lambda s: before[s] + costs[4 * s + after])
        out.append((state, after))
        after = state
    return out[::-1]


def repair(roles: list[int | None], before: int, after: int) -> list[tuple[int, str, tuple[int, ...]]]:
    """New role, action and turns inserted in front, for each turn between two states."""
    costs, steps = [0.0 if s == before else NEVER for s in range(4)], []
    for role in roles:
        costs, came = advance(costs, role)
        steps.append(came)
    out = []
    for role, came in zip(roles[::-1], steps[::-1], strict=True):
        state = came[after]
        out.append((after, *OPTIONS[role][state][after][1:]))
        after = state
    return out[::-1]


def render(turns: list[tuple[int, str, tuple[int, ...]]], texts: list[str], first: bool, last: bool) -> list[str]:
    """Each turn's part of the conversation's text; joined in order, the parts are the whole.

    A message is closed by the next one, or at the end of the conversation. Markers
    inside a text are broken up, so that a text can't open a turn.
    """
    parts = []
    for (role, action, inserted), text in zip(turns, texts, strict=True):
        text = text.replace("<|", "< |")
        if action == "merge":
            parts.append(JOINT + text)
            continue
        opened = CLOSE.join(OPEN.format(STATES[r]) for r in (*inserted, role))
        parts.append(("" if first and not parts else CLOSE) + opened + text)
    if last:
        parts[-1] += CLOSE
        if turns[-1][0] != ASSISTANT:
            missing = (*(fillers(turns[-1][0], ASSISTANT) or ()), ASSISTANT)
            parts[-1] += "".join(OPEN.format(STATES[r]) + CLOSE for r in missing)
    return parts


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)


def _number_segments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows with ``position``, which grows from row to row and partition to partition, and ``part``, one for ``size`` rows."""
    seen = TaskContext.get().partitionId() << 40
    for batch in batches:
        position = seen + np.arange(batch.num_rows)
        yield batch.append_column("position", pa.array(position)).append_column("part", pa.array(position // size))
        seen += batch.num_rows


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each turn of ``turns`` (conv_id, turn, role, text): its repaired role and rendered text.

    Columns: conv_id, turn, position, new_role, action (keep, relabel or merge), n_inserted
    (empty turns put in front) and rendered. The rendered parts of a conversation,
    in the order of position, make up its training text. Turns of one number are taken
    as system, user, assistant, those without a number come last, an unknown role takes whichever fits, a null text is empty,
    and repeated turns of one role merge. Rows without a conv_id form one
    conversation.
    """
    shared_dir(turns.sparkSession)
    known = F.create_map(*(F.lit(x) for item in ROLE_NAMES.items() for x in item))
    place = [F.col("conv_id"), F.col("turn").asc_nulls_last(), known[F.lower(F.trim("role"))].asc_nulls_last(), F.col("role")]
    # Saved, since ranges drawn anew could cut the segments elsewhere.
    rows = (turns.select("conv_id", "turn", "role", "text")
            .repartitionByRange(*place, F.substring("text", 1, RANGE_CHARS)).sortWithinPartitions(*place, "text")
            .mapInArrow(partial(_number_segments, size=SEGMENT_TURNS),
                        "conv_id long, turn long, role string, text string, position long, part long")
            .select("conv_id", "part", "turn", "role", "text", "position").checkpoint())

    def summarise(batches):
        found = ((*key, segment_costs([role_state(r[3]) for r in own]))
                 for key, own in groupby(_rows(batches), lambda r: r[:2]))
        return _batches(found, ["conv_id", "part", "costs"], [pa.int64(), pa.int64(), pa.list_(pa.float64())])

    def choose(batches):
        def solved():
            for conv, own in groupby(_rows(batches), lambda r: r[0]):
                own = list(own)  # a short row for each SEGMENT_TURNS turns
                for i, states in enumerate(choose_states([r[2] for r in own])):
                    yield conv, own[i][1], *states, i == 0, i == len(own) - 1
        return _batches(solved(), ["conv", "segment", "before", "after", "first", "last"],
                        [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_()])

    def finish(batches):
        def repaired():
            for (conv, _), own in groupby(_rows(batches), lambda r: r[:2]):
                own = list(own)
                before, after, first, last = own[0][6:]
                fixed = repair([role_state(r[3]) for r in own], before, after)
                parts = render(fixed, [r[4] or "" for r in own], first, last)
                for row, (role, action, inserted), text in zip(own, fixed, parts, strict=True):
                    yield conv, row[2], row[5], STATES[role], action, len(inserted), text
        return _batches(repaired(), ["conv_id", "turn", "position", "new_role", "action", "n_inserted", "rendered"],
                        [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.string()])

    costs = rows.mapInArrow(summarise, "conv_id long, part long, costs array<double>")
    states = costs.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        choose, "conv long, segment long, before int, after int, first boolean, last boolean")
    joined = rows.join(states, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("part") == F.col("segment")))
    return (joined.drop("conv", "segment").repartition("conv_id", "part").sortWithinPartitions("conv_id", "position")
            .mapInArrow(finish, "conv_id long, turn long, position long, new_role string, action string, n_inserted int, rendered string"))
