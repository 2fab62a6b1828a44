"""Repair of logged conversations with the cheapest edits.

A well-formed conversation has an optional system turn and then user and assistant turns in alternation,
ending with the assistant. Turns are kept, given another role, deleted or inserted at the least total cost.

The search runs backwards over a conversation and keeps, for each state, the cost of the best way to the
end. It stores these costs only at checkpoints and computes the stretch between two of them again while it
walks forward to pick the edits. Conversations are cut into blocks whose borders are such checkpoints too, so
a very long conversation is spread over many tasks, and only one small row for each block meets in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from tidepool.llm.common import stored
from tidepool.session import ship_package

# Costs of the edits; keeping a turn costs nothing. A truncated turn that stays adds its own cost.
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States are the role of the last turn. A turn's code is the state it leads to plus 4 times its fault.
START, SYSTEM, USER, ASSISTANT = range(4)
FAULTS = ["none", "truncated", "blank", "duplicate"]
ROLES = [None, "system", "user", "assistant"]
# The role that follows each state; a system turn can only open a conversation.
FOLLOWING = (USER, USER, ASSISTANT, USER)
END = (0, 4, 2, 0)

Costs = tuple[float, float, float, float]

STEP_TYPES = {
    "conv_id": pa.null(), "step": pa.int64(), "edit": pa.string(), "role": pa.string(), "turn": pa.int64(),
    "said": pa.struct({"a": pa.int64(), "b": pa.int64()}), "fault": pa.string(), "illegal": pa.bool_()}


def _kept_state(code: int, state: int) -> int | None:
    """The state after keeping a turn as it is, or None where it doesn't fit."""
    role, fault = code % 4, code // 4
    if fault > 1 or role == START or role != FOLLOWING[state] and (role, state) != (SYSTEM, START):
        return None
    return role


def costs_before(code: int, after: Costs) -> Costs:
    """Least cost to the end from each state before a turn, given those after it."""
    best = []
    for state in range(4):
        cost = DELETE + after[state]
        if code < 8:
            worn = TRUNCATED * (code >= 4)
            cost = min(cost, RENAME + worn + after[FOLLOWING[state]])
            if (kept := _kept_state(code, state)) is not None:
                cost = min(cost, worn + after[kept])
        best.append(cost)
    user, assistant = min(best[USER], INSERT + best[ASSISTANT]), min(best[ASSISTANT], INSERT + best[USER])
    return min(best[START], INSERT + user), min(best[SYSTEM], INSERT + user), user, assistant


def _edit(code: int, state: int, here: Costs, after: Costs) -> tuple[str, int]:
    """First edit in ASCII order that lies on a cheapest way, and the state it leads to."""
    if DELETE + after[state] == here[state]:
        return "D", state
    if INSERT + here[FOLLOWING[state]] == here[state]:
        return "I", FOLLOWING[state]
    kept = _kept_state(code, state)
    if kept is not None and TRUNCATED * (code >= 4) + after[kept] == here[state]:
        return "K", kept
    return "R", FOLLOWING[state]


def cheapest_edits(codes: list[int], state: int = START, after: Costs = END,
                   last: bool = True) -> tuple[list[tuple[int, str, int]], int]:
    """The ASCII-least of the cheapest edits as (turn's index, edit, new state), and the final state.

    Memory beyond the turns and edits grows with the square root of their number. ``last`` tells that the
    conversation ends here, so that closing turns may have to be inserted.
    """
    stride, saved, costs = max(1, isqrt(len(codes))), {len(codes): after}, after
    for i in reversed(range(len(codes))):
        costs = costs_before(codes[i], costs)
        if i % stride == 0:
            saved[i] = costs
    edits = []
    for start in range(0, len(codes), stride):
        end = min(start + stride, len(codes))
        stretch = [saved[end]]
        for i in reversed(range(start, end)):
            stretch.append(costs_before(codes[i], stretch[-1]))
        for i in range(start, end):
            here, following = stretch[end - i], stretch[end - i - 1]
            edit = ""
            while edit in ("", "I"):
                edit, state = _edit(codes[i], state, here, following)
                edits.append((i, edit, state))
    while last and after[state]:
        state = FOLLOWING[state]
        edits.append((len(codes) - 1, "I", state))
    return edits, state


@F.pandas_udf(ArrayType(DoubleType()))
def _passages(codes: pd.Series) -> pd.Series:
    """Least costs through a block, from each state before it to each state after it."""
    def through(block) -> list[float]:
        columns = []
        for target in range(4):
            costs = tuple(0.0 if s == target else inf for s in range(4))
            for code in reversed(block):
                costs = costs_before(code, costs)
            columns.append(costs)
        return [columns[to][origin] for origin in range(4) for to in range(4)]
    return codes.map(through)


@F.pandas_udf(ArrayType(IntegerType()))
def _exits(codes: pd.Series, after: pd.Series) -> pd.Series:
    """State after a block for each state before it."""
    return pd.Series([[cheapest_edits(list(c), s, tuple(a), last=False)[1] for s in range(4)]
                      for c, a in zip(codes, after, strict=True)])


def _costs_after_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values("block")
    costs, found = tuple(map(float, END)), []
    for passages in reversed(blocks["passages"].tolist()):
        found.append(list(costs))
        costs = tuple(min(passages[4 * s + to] + costs[to] for to in range(4)) for s in range(4))
    return blocks[["conv_id", "block"]].assign(after=found[::-1])


def _states_before_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values("block")
    state, states = START, []
    for exits in blocks["exits"]:
        states.append(state)
        state = int(exits[state])
    codes = [-1, *blocks["last_code"].tolist()[:-1]]
    ends = [False] * (len(blocks) - 1) + [True]
    return (blocks[["conv_id", "block", "after"]]
            .assign(state=states, previous=codes, last=ends))


def _borders(blocks: DataFrame) -> DataFrame:
    """For conversations of several blocks: costs after each block, and state and turn before it."""
    several = (blocks.groupBy("conv_id").count().filter("count > 1")
               .select(F.col("conv_id").alias("long_id")))
    cut = stored(blocks.join(several, F.expr("conv_id <=> long_id"), "left_semi")
                 .select("conv_id", "block", F.col("turns.code").alias("codes")), "conversation-blocks")
    id_type = blocks.schema["conv_id"].dataType.simpleString()
    after = (cut.select("conv_id", "block", _passages("codes").alias("passages")).groupBy("conv_id")
             .applyInPandas(_costs_after_blocks, f"conv_id {id_type}, block long, after array<double>"))
    # Blocks are unique, so that the conversation need not take part in the join.
    costs = cut.join(after.drop("conv_id").withColumnRenamed("block", "at"), F.expr("block = at"))
    return (costs.select("conv_id", "block", "after", _exits("codes", "after").alias("exits"),
                         F.element_at("codes", -1).alias("last_code")).groupBy("conv_id")
            .applyInPandas(_states_before_blocks, f"conv_id {id_type}, block long, after array<double>, "
                                                  "state int, previous int, last boolean"))


def _content(turns: DataFrame) -> DataFrame:
    """Turns with nulls as empty strings and ``said``, a 128-bit hash of role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), said.alias("said"))


def _coded(turns: DataFrame) -> DataFrame:
    """One narrow row for each turn, with its code and its position in the order."""
    initial = F.substring("role", 1, 1)
    state = (F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
             .otherwise(START))
    end = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    fault = F.when(end == "", 2).when(end.isin(".", "!", "?"), 0).otherwise(1)
    rows = _content(turns).select("conv_id", "turn", "said", F.substring("role", 1, 16).alias("role"),
                                  F.substring("text", 1, 16).alias("head"), state.alias("state"),
                                  fault.alias("fault"))
    # Equal rows are counted before they are shuffled.
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    order = F.struct(F.col("turn").isNotNull().alias("set"), "turn")
    again = (rows.groupBy(F.col("conv_id").alias("same_id"), F.col("said").alias("same"))
             .agg(F.count("*").alias("n"), F.min(order).alias("first")).filter("n > 1"))
    rows = rows.join(again, F.expr("conv_id <=> same_id and said = same"), "left")
    repeated = (F.col("copy") > 1) | F.coalesce(order > F.col("first"), F.lit(False))
    fault = F.when((F.col("fault") != 2) & repeated, 3).otherwise(F.col("fault"))
    by = ["conv_id", "turn", "role", "head", "said", "copy"]
    return (rows.select("*", order.alias("order"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
            .select(*by, (F.col("state") + 4 * fault).alias("code"))
            .repartitionByRange(*by).sortWithinPartitions(*by)
            .select("conv_id", "turn", "said", "code", F.monotonically_increasing_id().alias("place")))


def repair_steps(turns: DataFrame, block_turns: int = 4096) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row for each edit: ``conv_id``, ``step`` (its order), ``edit``, ``role`` (given by edits R and I),
    ``turn``, ``said`` (a hash of the turn), ``fault`` and ``illegal`` (whether the turn's role can't follow
    the one before it in the log). The edits are K to keep a turn, R to make it a user's or an assistant's,
    D to delete it and I to insert an empty turn. Of equally cheap repairs, the one whose edits come first in
    ASCII order is taken.

    A turn's first fault counts: it is blank, has the role and text of an earlier one, or doesn't end with a
    full stop, exclamation or question mark. The first two must go. Roles count by their first letter. Turns
    are ordered by ``turn`` with nulls first, then by role, the beginning of the text and its hash. Null roles
    and texts are empty; turns without ``conv_id`` are one conversation. An empty table gives no edits.
    ``block_turns``, a power of two, bounds the turns of one conversation in a task's hands.
    """
    ship_package(turns.sparkSession)
    shift = block_turns.bit_length() - 1
    blocks = stored(
        _coded(turns).groupBy("conv_id", F.shiftright("place", shift).alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "code", "turn", "said"))).alias("turns"))
        .select("conv_id", F.col("turns")[0]["place"].alias("block"), "turns"), "conversations")
    borders = _borders(blocks).drop("conv_id").withColumnRenamed("block", "at")
    known = blocks.join(borders, F.expr("block = at"), "left").drop("at")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in STEP_TYPES}
            for block in batch.to_pylist():
                turns, after = block["turns"], block["after"]
                codes = [t["code"] for t in turns]
                if after is None:
                    edits, _ = cheapest_edits(codes)
                else:
                    edits, _ = cheapest_edits(codes, block["state"], tuple(after), block["last"])
                before = [-1 if after is None else block["previous"], *codes]
                used = [0] * len(turns)
                for i, letter, state in edits:
                    turn, own = turns[i], letter != "I"
                    # A turn has at most five edits: two insertions on either side and its own.
                    out["step"].append(8 * turn["place"] + used[i])
                    used[i] += 1
                    out["conv_id"].append(block["conv_id"])
                    out["edit"].append(letter)
                    out["role"].append(ROLES[state] if letter in "IR" else None)
                    out["turn"].append(turn["turn"] if own else None)
                    out["said"].append(turn["said"] if own else None)
                    out["fault"].append(FAULTS[codes[i] // 4] if own else None)
                    out["illegal"].append(own and before[i] >= 0 and not _follows(before[i] % 4, codes[i] % 4))
            types = STEP_TYPES | {"conv_id": batch.schema.field("conv_id").type}
            yield pa.RecordBatch.from_pydict(out, pa.schema(types.items()))

    id_type = known.schema["conv_id"].dataType.simpleString()
    return known.mapInArrow(edit, f"conv_id {id_type}, step long, edit string, role string, turn long, "
                                  "said struct<a: long, b: long>, fault string, illegal boolean")


def _follows(role: int, following: int) -> bool:
    return (role, following) in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))


def repair_report(steps: DataFrame) -> DataFrame:
    """Faults and repair of each conversation, from the result of ``repair_steps``.

    ``gaps`` counts the numbers missing between the smallest and largest ``turn``, ``illegal`` the turns whose
    role can't follow the one before; ``audit`` lists the edits.
    """
    def total(condition: Column | str) -> Column:
        return F.count_if(F.expr(condition) if isinstance(condition, str) else condition)

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    worn = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED).otherwise(0)
    price = F.when(F.col("edit") == "R", RENAME).when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT)
    edits = F.array_sort(F.collect_list(F.struct("step", "edit")))
    return steps.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), *[total(F.col("fault") == f).alias(f) for f in
                                                    ("blank", "duplicate", "truncated")],
        total("illegal").alias("illegal"), F.sum(F.coalesce(price, F.lit(0)) + worn).alias("cost"),
        F.array_join(F.transform(edits, lambda e: e["edit"]), "").alias("audit"))


def repaired_turns(turns: DataFrame, steps: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``step`` (the order of the turns), ``role`` and ``text``."""
    texts = (_content(turns).groupBy(F.col("conv_id").alias("text_id"), F.col("turn").alias("text_turn"),
                                     F.col("said").alias("text_said"))
             .agg(F.first("role").alias("old_role"), F.first("text").alias("text")))
    stay = steps.filter("edit != 'D'").select("conv_id", "step", "role", "turn", "said")
    same = F.expr("said = text_said and conv_id <=> text_id and turn <=> text_turn")
    return stay.join(texts, same, "left").select("conv_id", "step", F.coalesce("role", "old_role").alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))
