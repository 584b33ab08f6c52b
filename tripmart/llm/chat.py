"""Chat formatting with minimum-cost role repair.

A conversation is legal when an optional system turn comes first and user and assistant alternate from
the user on. Dynamic programming over that automaton finds the cheapest way to make a conversation
legal: merge a turn into the one before, give it another role, or insert empty turns. The repaired turns
are rendered as training text.

A very long conversation is split into chunks of turn numbers. Each chunk first sums up what it costs to
get from any state to any other; with those sums, the chunks of one conversation are repaired apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import keep, map_batches

# The states of the automaton: before the first turn, and after a turn of each role.
STATES = ["start", "system", "user", "assistant"]
NEXT = {"start": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]}
MERGE_COST = 1.0
RELABEL_COST = 3.0
UNKNOWN_ROLE_COST = 0.5
INSERT_COST = 2.0
CHUNK_TURNS = 4096
OPEN, CLOSE = "<|{role}|>\n", "\n<|end|>\n"
# A marker inside a turn's text would end the turn or begin another one.
MARKER = re.compile(r"<(?=\|(?:system|user|assistant|end)\|>)")
# Turns are numbered by chunk up to here; what lies beyond shares the last chunk on its side.
LAST_CHUNK = 1 << 29


@cache
def _inserts(state: str, role: str) -> list[str] | None:
    """The fewest empty turns that make a turn of `role` legal after `state`, or None."""
    paths: list[tuple[str, list[str]]] = [(state, [])]
    for at, path in paths:
        if role in NEXT[at]:
            return path
        if len(path) < len(STATES):
            paths += [(step, [*path, step]) for step in NEXT[at]]
    return None


@cache
def moves(role: str | None) -> dict[tuple[int, int], tuple[float, str, list[str]]]:
    """The cheapest move between two states for a turn labelled `role`: cost, action, inserted roles."""
    best = {}
    for a, state in enumerate(STATES):
        for b, new in enumerate(STATES[1:], 1):
            label = 0.0 if new == role else RELABEL_COST if role in STATES[1:] else UNKNOWN_ROLE_COST
            options = [(MERGE_COST + label, "merge", [])] if new == state else []
            if (path := _inserts(state, new)) is not None:
                options.append((INSERT_COST * len(path) + label, "keep" if new == role else "relabel", path))
            if options:
                best[a, b] = min(options, key=lambda o: o[0])
    return best


@cache
def _costs(role: str | None) -> np.ndarray:
    out = np.full((len(STATES), len(STATES)), np.inf)
    for step, (cost, _, _) in moves(role).items():
        out[step] = cost
    return out


def chunk_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost from each state before the turns to each state after them."""
    total = np.where(np.eye(len(STATES), dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + _costs(role)[None]).min(axis=1)
    return total


def repair(roles: list[str | None], enter: int = 0, leave: int | None = None) -> list[tuple[int, str, list[str]]]:
    """For each turn: the new role's state, the action and the empty turns inserted before it."""
    cost = np.where(np.arange(len(STATES)) == enter, 0.0, np.inf)
    came = []
    for role in roles:
        table = cost[:, None] + _costs(role)
        came.append(table.argmin(axis=0))
        cost = table.min(axis=0)
    state = _last(cost) if leave is None else leave
    out = []
    for role, back in zip(reversed(roles), reversed(came), strict=True):
        before = int(back[state])
        _, action, inserted = moves(role)[before, state]
        out.append((state, action, inserted))
        state = before
    return out[::-1]


def _last(cost: np.ndarray) -> int:
    """The cheapest final state; a conversation may not end with the system turn unless nothing follows."""
    return int((cost + np.array([0, INSERT_COST, 0, 0])).argmin())


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[dict]]:
    """Neighbouring rows with equal keys."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and any(held[0][k] != row[k] for k in keys):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _borders(turns: DataFrame) -> DataFrame:
    """For conversations of several chunks: the states in which each chunk begins and ends."""
    several = (turns.groupBy("conv_id").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b"))
               .where("a < b").select(F.col("conv_id").alias("several")))
    order = ["conv_id", "chunk", "turn", "role", "tie"]
    rows = turns.join(several, F.col("conv_id").eqNullSafe(F.col("several")), "left_semi").repartition("conv_id", "chunk").sortWithinPartitions(*order)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("costs", pa.list_(pa.float64()))])
        for held in _groups(batches, order[:2]):
            costs = chunk_costs([r["role"] for r in held]).ravel().tolist()
            yield pa.RecordBatch.from_pylist([{"conv_id": held[0]["conv_id"], "chunk": held[0]["chunk"],
                                               "costs": costs}], schema)

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("enter", pa.int32()),
                            ("leave", pa.int32()), ("goes_on", pa.bool_())])
        for held in _groups(batches, order[:1]):
            cost, came = np.array([0.0, np.inf, np.inf, np.inf]), []
            for row in held:
                table = cost[:, None] + np.array(row["costs"]).reshape(len(STATES), -1)
                came.append(table.argmin(axis=0))
                cost = table.min(axis=0)
            state, out = _last(cost), []
            for row, back in zip(reversed(held), reversed(came), strict=True):
                out.append({"conv_id": row["conv_id"], "chunk": row["chunk"], "enter": int(back[state]), "leave": state,
                            "goes_on": bool(out)})
                state = int(back[state])
            yield pa.RecordBatch.from_pylist(out, schema)

    costs = map_batches(rows.select(order), sums, "conv_id long, chunk long, costs array<double>")
    return map_batches(costs.repartition("conv_id").sortWithinPartitions("conv_id", "chunk"), states,
                       "conv_id long, chunk long, enter int, leave int, goes_on boolean")


def format_chats(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """One row for each turn: conv_id, turn, role, new_role, action, inserted, position, rendered.

    Joining `rendered` in order of `position` gives a conversation's training text. Turns are taken in
    order of turn number, then role, then text; null numbers come first. A null text is empty, a null or
    unknown role takes the cheapest legal one, and repeated rows are turns of their own. Turns without a
    conv_id form a conversation. A marker inside a text gets a blank after its first character."""
    tie = F.xxhash64("text")
    chunk = F.greatest(F.least(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(LAST_CHUNK)), F.lit(-LAST_CHUNK))
    chunk = F.when(F.col("turn").isNull(), -LAST_CHUNK - 1).otherwise(chunk)
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         "role", "text", tie.alias("tie"), chunk.alias("chunk"))
    borders = keep(spark, _borders(turns.select("conv_id", "turn", "role", "tie", "chunk")), "chat-borders")
    order = ["conv_id", "chunk", "turn", "role", "tie"]
    same = turns["conv_id"].eqNullSafe(borders["conv_id"]) & (turns["chunk"] == borders["chunk"])
    rows = (turns.join(borders, same, "left").select(turns["*"], "enter", "leave", "goes_on")
            .repartition("conv_id", "chunk").sortWithinPartitions(*order))
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                        ("new_role", pa.string()), ("action", pa.string()), ("inserted", pa.list_(pa.string())),
                        ("position", pa.int64()), ("rendered", pa.string())])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for held in _groups(batches, order[:2]):
            first = held[0]
            enter = first["enter"] or 0
            plan = repair([r["role"] for r in held], enter, first["leave"])
            for k, (row, (state, action, inserted)) in enumerate(zip(held, plan, strict=True)):
                role, text = STATES[state], MARKER.sub("< ", row["text"] or "")
                begun = enter or k
                if action == "merge":
                    text = "\n" + text
                else:
                    empty = "".join(OPEN.format(role=r) + CLOSE for r in inserted)
                    text = (CLOSE if begun else "") + empty + OPEN.format(role=role) + text
                if k == len(held) - 1 and not first["goes_on"]:
                    text += CLOSE
                out.append({"conv_id": row["conv_id"], "turn": row["turn"], "role": row["role"], "new_role": role,
                            "action": action, "inserted": inserted,
                            "position": first["chunk"] * (1 << 32) + k, "rendered": text})
            if len(out) >= 2000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    return map_batches(rows, step, "conv_id long, turn long, role string, new_role string, action string, "
                                   "inserted array<string>, position long, rendered string")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render all conversations."""
    return format_chats(spark, spark.read.parquet(f"{folder}/conversations.parquet"))
