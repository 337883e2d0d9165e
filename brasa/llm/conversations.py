"""Repair conversations by the cheapest edits, so that they open with the user and end with the assistant."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.session import fresh_work_dir

KEEP, REROLE, DELETE, INSERT, CUT = 0, 2, 3, 2, 1
#: Letters of an edit script. Lower case inserts an empty turn of that role, upper case gives a turn that role.
_ROLES = {"u": "user", "a": "assistant"}

# What a repaired conversation has so far: nothing and nothing to come, nothing yet, a system turn, or a last turn by
# the user or the assistant.
_NONE, _OPEN, _SYSTEM, _USER, _ASSISTANT, _DEAD = range(6)
_NEXT = np.array([_DEAD, _USER, _USER, _ASSISTANT, _USER])
# After keeping a turn of another role, the system, the user or the assistant.
_KEPT = np.full((5, 4), _DEAD)
_KEPT[_OPEN, 1:3] = _SYSTEM, _USER
_KEPT[_SYSTEM, 2] = _KEPT[_ASSISTANT, 2] = _USER
_KEPT[_USER, 3] = _ASSISTANT
_FAR = 1 << 40

# Facts of a turn in one byte: the role's initial in the low bits.
_BLANK, _UNFINISHED = 4, 8

SEGMENT_ROWS, SEGMENT_BYTES = 1024, 1 << 20
_SEGMENT = ("conv_id long, segment long, facts binary, keys array<long>, numbers array<long>, "
            "turns array<struct<role: string, text: string>>")


class Repair(NamedTuple):
    """``conversations`` has one row each; ``turns`` has the repaired turns, in segments."""

    conversations: DataFrame
    turns: DataFrame


def _segments(turns: DataFrame) -> DataFrame:
    """Runs of consecutive turns of one conversation, of bounded length."""
    initial = F.position(F.substring("role", 1, 1), F.lit("sua"))
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    facts = (F.when(F.length("role") > 0, initial).otherwise(0)
             + F.when(last == "", _BLANK).when(~last.isin(*".!?"), _UNFINISHED).otherwise(0))
    rows = turns.select(
        "conv_id", "turn", "role", "text", facts.cast("tinyint").alias("facts"),
        F.xxhash64("role", "text", F.lit(7)).alias("key"))
    # The start of a text orders like the text, and is enough to deal the rows.
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    ordered = (dealt.sortWithinPartitions("conv_id", "turn", "role", "text")
               .withColumn("at", F.monotonically_increasing_id()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["conv_id"].fill_null(-1 << 63).to_numpy()
            if not ids.size:
                continue
            sizes = np.cumsum(np.array([len(t or "") for t in batch["text"].to_pylist()]))
            run = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
            row = np.arange(ids.size) - np.repeat(run, np.diff([*run, ids.size]))
            parts = np.stack([ids, row // SEGMENT_ROWS, sizes // SEGMENT_BYTES])
            first = np.flatnonzero(np.concatenate(([True], (parts[:, 1:] != parts[:, :-1]).any(0))))
            ends = pa.array([*first, ids.size], pa.int32())
            facts = batch["facts"].to_numpy().astype(np.uint8).tobytes()
            content = pa.StructArray.from_arrays([batch["role"], batch["text"]], ["role", "text"])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"].take(pa.array(first)), batch["at"].take(pa.array(first)),
                 pa.array([facts[a:b] for a, b in zip(first, [*first[1:], ids.size])], pa.binary()),
                 *(pa.ListArray.from_arrays(ends, column) for column in (batch["key"], batch["turn"], content))],
                ["conv_id", "segment", "facts", "keys", "numbers", "turns"])

    return ordered.mapInArrow(cut, _SEGMENT)


def _duplicates(keys: np.ndarray) -> np.ndarray:
    """Marks each value that occurs earlier."""
    out = np.ones(keys.size, bool)
    out[np.unique(keys, return_index=True)[1]] = False
    return out


def _costs(facts: np.ndarray, drop: np.ndarray) -> np.ndarray:
    """The least cost to the end, by conversation, number of turns passed and state.

    ``facts`` has a row for each conversation and stands flush right.
    """
    count, length = facts.shape
    cost = np.full((count, length + 1, 6), _FAR, np.int64)
    cost[:, length, [_NONE, _ASSISTANT]] = 0
    every = np.arange(count)[:, None]
    for at in range(length, -1, -1):
        here = cost[:, at]
        if at < length:
            after, fact = cost[:, at + 1], facts[:, at]
            cut = CUT * (fact & _UNFINISHED > 0)
            kept = np.minimum(KEEP + after[every, _KEPT[:, fact & 3].T], REROLE + after[:, _NEXT]) + cut[:, None]
            here[:, :5] = np.minimum(after[:, :5] + DELETE, np.where(drop[:, at, None], _FAR, kept))
        for _ in range(2):  # the user's and the assistant's turn may both be missing
            here[:, :5] = np.minimum(here[:, :5], INSERT + here[:, _NEXT])
    return cost


def _scripts(facts: np.ndarray, drop: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and script of the cheapest repair of each conversation; among equals, the least by its edits' initials.

    An optimal arc is an edit that starts a cheapest way to the end. No two
    arcs of a node share an initial, so the least one fixes the way. Nodes are
    then ranked by the first 1, 2, 4, ... edits of their ways: the rank of
    twice the length joins a node's rank with that of the node its pointer
    leads to. The ranks of whole ways decide between the two ways to start.
    """
    count, length = facts.shape
    cost = _costs(facts, drop)
    node = np.arange(count * (length + 1) * 6).reshape(count, length + 1, 6)
    to, letter = node.copy(), np.zeros(node.shape, np.int8)
    after, below, fact = cost[:, 1:], node[:, 1:], facts[:, :, None]
    cut = CUT * (fact & _UNFINISHED > 0)
    rows, places = np.ogrid[:count, :length]
    kept = _KEPT[:, facts & 3].transpose(1, 2, 0)
    reached = cost[:, :, :5] < _FAR
    # From the last to the first initial, so that the least one stays: Rerole, Keep, Insert, Delete.
    for name, price, target, value in (
            (4, REROLE + cut, below[:, :, _NEXT], after[:, :, _NEXT]),
            (3, KEEP + cut, below[rows[..., None], places[..., None], kept], after[rows[..., None], places[..., None], kept]),
            (2, INSERT, node[:, :, _NEXT], cost[:, :, _NEXT]),
            (1, DELETE, below[:, :, :5], after[:, :, :5])):
        span = slice(None) if name == 2 else slice(length)
        best = reached[:, span] & (price + value == cost[:, span, :5])
        if name > 2:
            best &= ~drop[:, :, None]
        to[:, span, :5][best], letter[:, span, :5][best] = target[best], name

    begin = node[np.arange(count), length - sizes]
    pointers, rank = [to.ravel()], letter.ravel().astype(np.int64)
    while True:
        last = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[last], return_inverse=True)[1]
        onward = last[last]
        if (onward[begin] == last[begin]).all():
            break
        pointers.append(onward)
    price = cost.ravel()[begin]
    empty = (price[:, _NONE] < price[:, _OPEN]) | ((price[:, _NONE] == price[:, _OPEN])
                                                  & (rank[begin[:, _NONE]] <= rank[begin[:, _OPEN]]))
    start = np.where(empty, begin[:, _NONE], begin[:, _OPEN])
    way = start[:, None]
    for pointer in reversed(pointers):
        way = np.stack([way, pointer[way]], 2).reshape(count, -1)
    state = to.ravel()[way] % 6
    code = np.where(letter.ravel()[way] == 4, np.where(state == _USER, ord("U"), ord("A")),
                    np.where(letter.ravel()[way] == 2, np.where(state == _USER, ord("u"), ord("a")),
                             np.array([0, ord("D"), 0, ord("K"), 0])[letter.ravel()[way]]))
    return cost.ravel()[start], [row.tobytes().rstrip(b"\0").decode() for row in code.astype(np.uint8)]


def _by_segment(script: str, sizes: list[int]) -> list[str]:
    """Cut a script so that each part passes as many turns as its segment has; the last one takes what is left."""
    ends = np.flatnonzero(~np.isin(np.frombuffer(script.encode(), np.uint8), [*b"ua"])) + 1
    at = [0, *(int(ends[n - 1]) for n in np.cumsum(sizes[:-1])), len(script)]
    return [script[a:b] for a, b in zip(at, at[1:])]


_SOLVED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "edits array<struct<segment: long, script: string>>")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Conversations of similar length are solved together, in a table with a row for each.
        found = [sorted(parts, key=lambda p: p["segment"]) for parts in batch["parts"].to_pylist()]
        facts = [np.frombuffer(b"".join(p["facts"] for p in parts), np.uint8) for parts in found]
        classes: dict[int, list[int]] = {}
        for i, fact in enumerate(facts):
            classes.setdefault(fact.size.bit_length(), []).append(i)
        out = []
        for members in classes.values():
            sizes = np.array([facts[i].size for i in members])
            table = np.zeros((len(members), sizes.max()), np.uint8)
            twice = np.zeros(table.shape, bool)
            for row, i in enumerate(members):
                keys = np.concatenate([np.array(p["keys"], np.int64) for p in found[i]])
                table[row, table.shape[1] - sizes[row]:] = facts[i]
                twice[row, table.shape[1] - sizes[row]:] = _duplicates(keys)
            blank = table & _BLANK > 0
            twice &= ~blank
            costs, scripts = _scripts(table, blank | twice, sizes)
            inside = np.arange(table.shape[1]) >= table.shape[1] - sizes[:, None]
            pair = (table[:, :-1] & 3) * 4 + (table[:, 1:] & 3)
            illegal = ~np.isin(pair, [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2]) & inside[:, :-1]
            short = (table & _UNFINISHED > 0) & ~twice
            for row, i in enumerate(members):
                turns = {t for p in found[i] for t in p["numbers"] if t is not None}
                edits = _by_segment(scripts[row], [len(p["facts"]) for p in found[i]])
                out.append({
                    "conv_id": batch["conv_id"][i].as_py(),
                    "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
                    "blank": int(blank[row].sum()), "duplicate": int(twice[row].sum()), "truncated": int(short[row].sum()),
                    "illegal": int(illegal[row].sum()), "cost": int(costs[row]),
                    "audit": scripts[row].translate(str.maketrans("uaUA", "IIRR")),
                    "edits": [{"segment": p["segment"], "script": s} for p, s in zip(found[i], edits)]})
        yield pa.RecordBatch.from_pylist(out, _ARROW)


_ARROW = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
    ("edits", pa.list_(pa.struct([("segment", pa.int64()), ("script", pa.string())])))])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each segment after its edits."""
    for batch in batches:
        out = []
        for turns, script in zip(batch["turns"].to_pylist(), batch["script"].to_pylist()):
            left, kept = iter(turns), []
            for edit in script:
                turn = {"role": _ROLES[edit], "text": ""} if edit in _ROLES else next(left)
                if edit in "UA":
                    turn = {"role": _ROLES[edit.lower()], "text": turn["text"]}
                if edit != "D":
                    kept.append(turn)
            out.append(kept)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["segment"],
             pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))],
            ["conv_id", "segment", "turns"])


def repair(turns: DataFrame) -> Repair:
    """Find the faults of ``turns`` (conv_id, turn, role, text) and mend them by the cheapest edits.

    The turns of a conversation are taken by ``turn`` (null first), then role
    and text. The first fault of a turn counts: blank, a duplicate of an
    earlier turn, or truncated (its last letter does not end a sentence). Blank
    and duplicate turns are deleted, at ``DELETE`` each. Others may be kept,
    given another role or deleted, and empty turns may be inserted, until the
    roles are an optional system turn and then pairs of user and assistant, or
    nothing. A truncated turn that stays adds ``CUT``.

    ``conversations`` has ``(conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit)``: missing turn numbers, turns with each fault,
    neighbours whose roles do not follow each other, and the initials of the
    edits (Keep, Rerole, Delete, Insert), the least of all cheapest ones.
    ``turns`` has ``(conv_id, segment, turns)``: what remains, ordered by
    segment. A null text is blank, a null role is neither of the three, rows
    with a null conversation form one. An empty table gives empty results.

    A long conversation is spread over many tasks; only a few bytes of each
    turn come together to find its edits. Equal turns are told by 64-bit hashes.
    """
    spark, path = turns.sparkSession, fresh_work_dir(turns.sparkSession, "turns")
    _segments(turns.select("conv_id", "turn", "role", "text")).write.option("compression", "zstd").parquet(path)
    segments = spark.read.parquet(path)
    parts = segments.groupBy("conv_id").agg(F.collect_list(F.struct("segment", "facts", "keys", "numbers")).alias("parts"))
    solved_path = fresh_work_dir(spark, "edits")
    parts.mapInArrow(_solve, _SOLVED).write.parquet(solved_path)
    solved = spark.read.parquet(solved_path)
    edits = solved.select(F.explode("edits").alias("e")).select("e.*")
    mended = (segments.select("conv_id", "segment", "turns").join(edits, "segment").select("conv_id", "segment", "turns", "script")
              .mapInArrow(_apply, "conv_id long, segment long, turns array<struct<role: string, text: string>>"))
    return Repair(solved.drop("edits"), mended)


def digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of repaired ``turns``: their lines ``role:text``, joined by line feeds.

    A digest needs its lines in order, so one task reads those of a conversation, one segment after another.
    """
    line: Column = F.array_join(F.transform("turns", lambda t: F.concat_ws(
        ":", F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit("")))), "\n")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, lines = None, None, False
        done: list[tuple] = []
        for batch in batches:
            for conversation, text in zip(batch["conv_id"].to_pylist(), batch["lines"].to_pylist()):
                if state is None or conversation != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state, lines = conversation, hashlib.sha256(), False
                if text:
                    state.update(("\n" if lines else "").encode() + text.encode())
                    lines = True
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "repaired_sha256"])
                done = []
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])

    return (turns.select("conv_id", "segment", line.alias("lines")).repartition("conv_id")
            .sortWithinPartitions("conv_id", "segment").select("conv_id", "lines")
            .mapInArrow(digest, "conv_id long, repaired_sha256 string"))
