"""Repair of damaged conversations: the cheapest edits after which user and assistant take turns.

A repaired conversation is empty, or has an optional system message and then one or more
pairs of a user and an assistant message. Each message is kept, given the other role or
deleted, and empty messages may be inserted. The costs of all ways to the end are found
backwards over the messages. Among the cheapest edits, the ones whose initials come first
in ASCII order are taken: nodes on optimal arcs are ranked by what follows them over one,
two, four ... edits. Conversations of one rank need the same edits, which are read off once,
through the pointers that were doubled with the ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
VISIBLE = r"[^\x20\x09-\x0D]"

# Where a repaired conversation stands: nothing yet, after the system, a user, an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
NOWHERE = -1
# Next state by state and by role: system, user, assistant, another one.
NEXT = np.array([[SYSTEM, USER, NOWHERE, NOWHERE], [NOWHERE, USER, NOWHERE, NOWHERE], [NOWHERE, NOWHERE, ASSISTANT, NOWHERE], [NOWHERE, USER, NOWHERE, NOWHERE]])
# Next state by state when the role is free to choose.
TURN = np.array([USER, USER, ASSISTANT, USER])
NEVER = 1 << 40


def costs_to_go(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost from every place and state to a complete conversation.

    ``codes`` holds the messages of all conversations one after the other, each as its
    role's number plus 4 if truncated or 8 if it must go; ``ends`` says where each
    conversation ends. Place i + c lies before message i of conversation c.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    last = (ends + np.arange(len(ends)))[order]
    costs = np.empty((len(codes) + len(ends), 4), np.int64)
    costs[last] = [0, 2 * INSERT, INSERT, 0]
    lengths = -sizes[order]
    for back in range(1, int(sizes.max(initial=0)) + 1):
        at = last[: np.searchsorted(lengths, -back, "right")] - back
        code = codes[at - order[: len(at)]]
        options = _arc_costs(code, costs[at + 1])
        best = np.minimum(options[0], np.minimum(options[2], options[3]))
        # One insertion, or none, comes before every edited message; two would lead back.
        best[:, [USER, ASSISTANT]] = np.minimum(best[:, [USER, ASSISTANT]], INSERT + best[:, [ASSISTANT, USER]])
        best[:, [START, SYSTEM]] = np.minimum(best[:, [START, SYSTEM]], INSERT + best[:, [USER]])
        costs[at] = best
    return costs


def _arc_costs(code: np.ndarray, after: np.ndarray) -> list[np.ndarray]:
    """Cost to the end by first edit (delete, insert, keep, rerole), message and state; insertions are left open."""
    role, fault = code % 4, code // 4
    extra = np.where(fault >= 2, NEVER, np.where(fault == 1, TRUNCATED, 0))[:, None]
    then = NEXT[:, role].T
    kept = np.where(then == NOWHERE, NEVER, np.take_along_axis(after, np.maximum(then, 0), 1) + KEEP)
    return [after + DELETE, np.full(after.shape, NEVER), kept + extra, after[:, TURN] + REROLE + extra]


def cheapest_edits(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(cost, kind, paths): paths[kind] holds a conversation's edits, each as in ``_label``.

    codes and ends are as for ``costs_to_go``.
    """
    costs = costs_to_go(codes, ends)
    conversation = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0) + 1)
    closing = np.zeros(len(costs), bool)
    closing[ends + np.arange(len(ends))] = True
    place = np.flatnonzero(~closing)
    options = np.full((4, *costs.shape), NEVER)
    options[:, place] = _arc_costs(codes[place - conversation[place]], costs[place + 1])
    options[1] = costs[:, TURN] + INSERT
    optimal = options == costs
    edit = np.where(optimal.any(0), optimal.argmax(0), -1)  # none where the conversation is complete

    # Node 4 * place + state, and the node that follows it; the last one is followed by itself.
    role = np.full(len(costs), 3)
    role[place] = codes[place - conversation[place]] % 4
    state = np.broadcast_to(np.arange(4), costs.shape)
    to = np.select([edit == 1, edit == 2, edit == 3], [TURN[state], NEXT[state, role[:, None]], TURN[state]], state)
    onward = (edit >= 0) & (edit != 1)
    pointer = (4 * (np.arange(len(costs))[:, None] + onward) + to).ravel()
    label = rank = _label(edit, TURN[state]).ravel()

    starts = 4 * (np.concatenate([[0], ends[:-1]]).astype(np.int64) + np.arange(len(ends)))
    pointers = [pointer]
    while label[pointers[-1][starts]].any():
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        pointers.append(pointer)
    rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + rank[pointer], return_inverse=True)[1]
    _, example, kind = np.unique(rank[starts], return_index=True, return_inverse=True)
    path, owner = starts[example], np.arange(len(example))
    for pointer in reversed(pointers):
        path, owner = np.stack([path, pointer[path]], 1).ravel(), np.repeat(owner, 2)
        path, owner = path[label[path] > 0], owner[label[path] > 0]
    cuts = np.searchsorted(owner, np.arange(len(example) + 1))
    return costs.ravel()[starts], kind, [label[path[a:b]] for a, b in zip(cuts[:-1], cuts[1:])]


def _label(edit, turn):
    """0 for no edit, else 2 for DELETE, 4 for INSERT, 6 for KEEP, 8 for REROLE (ASCII order), plus 1 if the turn is the assistant's."""
    return np.where(edit < 0, 0, 2 * edit + 2 + (turn == ASSISTANT))


def number_messages(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Messages as conv, turn, role, text, their number in the conversation, and what is wrong with them.

    Messages stand by turn, those without one first, then by role and text. A null role or
    text is one space. fault is the first of blank (no visible character), duplicate (role and
    text occurred before) and truncated (doesn't end with one of ``.!?``), else null. illegal
    says that a message can't follow the one before.
    """
    rows = messages.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text")
    )
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text", "_copy")
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), "blank")
        .when(F.col("_copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    numbered = rows.withColumn("_copy", copy).withColumn("number", F.row_number().over(order))
    pair = F.concat(F.lag(initial).over(order), initial)
    return numbered.withColumn("fault", fault).withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))).drop("_copy")


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """Per conversation of ``number_messages``: its faults, the least cost, and the edits.

    gaps counts the turns missing between the first and the last. audit has the initials of
    the edits (keep, rerole, delete, insert), and steps the repaired conversation: message,
    the number of the one that is kept (null if inserted), and role, if it gets a new one.
    A task holds a few numbers for each message of a conversation, never its texts.
    """
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0)).cast("int")
    code = F.when(role == 0, 3).otherwise(role - 1) + F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    found = numbered.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("number", code.alias("code")))).alias("_codes"),
    )
    found = found.withColumn("_codes", F.transform("_codes", lambda m: m["code"]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema.fields[:-1])
    return found.mapInArrow(_repair_batches, f"{schema}, cost long, audit string, steps array<struct<message: long, role: string>>")


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    initials = np.frombuffer(b"?DIKR", np.uint8)
    for batch in batches:
        lists = batch.column(batch.num_columns - 1)
        codes = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        cost, kind, paths = cheapest_edits(codes, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
        audits = [initials[p // 2].tobytes().decode() for p in paths]
        steps = []
        for p in paths:
            edit, number = p // 2, np.cumsum(p // 2 != 2)
            steps.append([
                {"message": None if e == 2 else int(n), "role": None if e == 3 else "assistant" if x % 2 else "user"} for e, n, x in zip(edit, number, p) if e != 1
            ])
        step = pa.list_(pa.struct([("message", pa.int64()), ("role", pa.string())]))
        added = [pa.array(cost, pa.int64()), pa.array(audits, pa.string()).take(pa.array(kind)), pa.array(steps, step).take(pa.array(kind))]
        yield pa.RecordBatch.from_arrays(batch.columns[:-1] + added, batch.schema.names[:-1] + ["cost", "audit", "steps"])


def repaired_messages(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv, place (from 0), role and text."""
    steps = plans.select("conv", F.posexplode("steps").alias("place", "_step")).select(F.col("conv").alias("_conv"), "place", "_step.*")
    kept = steps.withColumnRenamed("role", "_role").join(
        numbered, F.col("_conv").eqNullSafe(F.col("conv")) & (F.col("message") == F.col("number")), "left"
    )
    return kept.select(F.col("_conv").alias("conv"), "place", F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def joined_digests(lines: DataFrame, key: str, order: str, line: str) -> DataFrame:
    """SHA-256 (lowercase hex) of each key's lines, joined by newlines in ``order``; no key's text is ever held whole."""
    rows = lines.select(key, order, F.col(line).cast("binary").alias("_line")).repartition(key).sortWithinPartitions(key, order).select(key, "_line")

    def digest(batches):
        names, current, running = [key, "sha256"], None, None
        for batch in batches:
            keys, digests = [], []
            for k, text in zip(*(c.to_pylist() for c in batch.columns)):
                if running is None or k != current:
                    if running is not None:
                        keys.append(current)
                        digests.append(running.hexdigest())
                    current, running = k, hashlib.sha256(text)
                else:
                    running.update(b"\n" + text)
            kind = batch.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], names)
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([running.hexdigest()])], names)

    return rows.mapInArrow(digest, f"`{key}` {lines.schema[key].dataType.simpleString()}, sha256 string")
