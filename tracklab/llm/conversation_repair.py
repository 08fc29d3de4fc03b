"""Cheapest repairs that make conversations alternate between user and assistant.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  A dynamic programme finds the least cost from every turn and state on.
The edits that keep to it are arcs of a graph, and their letters along a path are the
audit.  Arcs are ranked by audits of 1, 2, 4, ... letters, each length from the ranks of
its halves; the least-ranked first arc and the doubled pointers then give the
alphabetically first of the cheapest audits without walking it letter by letter.

Only a few bytes a turn are kept for this, never its text.  The texts are streamed
past the finished audits in a second pass.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.session import materialize

WHITE_SPACE = " \t\n\v\f\r"
# Edits in alphabetical order: delete, insert, keep and rerole.
LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
# States: nothing kept so far, or the last role.  A conversation may end in START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that a turn added or renamed in each state gets.
WANTED = np.array([USER, USER, ASSISTANT, USER])
# The state after keeping a turn whose role is (none of them, system, user, assistant); -1 where it can't stay.
KEPT = np.array([[-1, SYSTEM, USER, -1], [-1, -1, USER, -1], [-1, -1, -1, ASSISTANT], [-1, -1, USER, -1]])
ROLES = ["", "system", "user", "assistant"]
NEVER = 1 << 40
# Turns that are worked on at once, and those of one conversation whose arcs are ranked together.
CHUNK = 50_000
PART = 50_000


def costs_from(roles: np.ndarray, must_go: np.ndarray, extra: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Least cost of the rest of a conversation from before each turn, and after the last, by state.

    Conversations lie one after another, with `counts` turns each and a row more than that here.
    """
    ends = np.cumsum(counts + 1) - 1
    cost = np.full((len(roles) + len(counts), 4), NEVER, np.int64)
    cost[ends] = [0, 2 * INSERT, INSERT, 0]
    order = np.argsort(-counts, kind="stable")
    longest = -np.sort(-counts)
    for step in range(1, int(counts.max(initial=0)) + 1):
        at = order[:np.searchsorted(-longest, -step, "right")]
        row = ends[at] - step
        cost[row] = edit_costs(cost[row + 1], roles[row - at], must_go[row - at], extra[row - at]).min(1)
        with_user = np.minimum(cost[row, USER], cost[row, ASSISTANT] + INSERT)
        cost[row, ASSISTANT] = np.minimum(cost[row, ASSISTANT], cost[row, USER] + INSERT)
        cost[row, USER] = with_user
        cost[row, :2] = np.minimum(cost[row, :2], with_user[:, None] + INSERT)
    return cost


def edit_costs(after: np.ndarray, roles: np.ndarray, must_go: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """Cost of deleting, keeping and reroling each turn in each state, given the costs `after` it."""
    kept = KEPT[:, roles].T
    keep = np.where(kept < 0, NEVER, np.take_along_axis(after, np.maximum(kept, 0), 1))
    stay = np.stack([keep, after[:, WANTED] + REROLE], 1) + extra[:, None, None]
    return np.concatenate([after[:, None] + DELETE, np.where(must_go[:, None, None], NEVER, stay)], 1)


def least_audits(cost: np.ndarray, roles: np.ndarray, must_go: np.ndarray, extra: np.ndarray, counts: np.ndarray,
                 states: np.ndarray, last: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The first of the cheapest audits of each stretch of turns, and the state after it.

    Stretches start in `states`.  The turns added after a stretch belong to it only
    where it is the `last` of its conversation.
    """
    layers = len(cost)
    ends = np.cumsum(counts + 1) - 1
    turn = np.delete(np.arange(layers), ends)
    state = np.arange(4)
    # What each letter costs in a node (a place between turns, and a state), and the node it leads to.
    price = np.full((layers, 4, 4), NEVER, np.int64)
    target = np.zeros((layers, 4, 4), np.int64)
    price[turn[:, None], [0, 2, 3]] = edit_costs(cost[turn + 1], roles, must_go, extra)
    price[:, 1] = cost[:, WANTED] + INSERT
    price[ends[~last], 1] = NEVER
    target[turn, 0] = 4 * (turn + 1)[:, None] + state
    target[:, 1] = 4 * np.arange(layers)[:, None] + WANTED
    target[turn, 2] = 4 * (turn + 1)[:, None] + KEPT[:, roles].T
    target[turn, 3] = 4 * (turn + 1)[:, None] + WANTED
    price, target = (x.transpose(0, 2, 1).reshape(-1, 4) for x in (price, target))
    node, letter = np.nonzero((price == cost.reshape(-1, 1)) & (price < NEVER))
    # Arc 0 stands for the end of every audit.
    letter, head = np.append(0, letter + 1), np.append(0, target[node, letter])
    first = np.zeros(4 * layers, np.int64)
    # A node's arcs have different letters, so the one with the first letter follows.
    first[node[::-1]] = np.arange(len(node), 0, -1)
    follow = np.append(0, first[head[1:]])
    rank, size, jumps = letter, (letter > 0).astype(np.int64), [follow]
    while jumps[-1].any():
        jump = jumps[-1]
        rank = np.unique(rank * (len(rank) + 5) + rank[jump], return_inverse=True)[1]
        size = size + size[jump]
        jumps.append(jump[jump])
    roots = 4 * (ends - counts) + states
    arcs = np.flatnonzero(np.isin(np.append(-1, node), roots))
    arcs = arcs[np.lexsort((rank[arcs], node[arcs - 1]))]
    begin = np.zeros(4 * layers, np.int64)
    begin[node[arcs[::-1] - 1]] = arcs[::-1]
    begin = begin[roots]
    # Every letter's arc, reached from the first by jumps of the powers of two in its number.
    sizes = size[begin]
    number = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    path = np.repeat(begin, sizes)
    for k, jump in enumerate(jumps):
        path = np.where(number >> k & 1, jump[path], path)
    text, cuts = LETTERS[letter[path] - 1].tobytes(), np.append(0, np.cumsum(sizes))
    states = states.copy()
    some = sizes > 0
    states[some] = head[path[cuts[1:][some] - 1]] % 4
    return [text[a:b] for a, b in zip(cuts, cuts[1:])], states


def audits(roles: np.ndarray, must_go: np.ndarray, extra: np.ndarray, counts: np.ndarray, part: int = PART) -> tuple[np.ndarray, list[str]]:
    """Least cost and first cheapest audit of each conversation; long ones are followed in stretches of `part` turns."""
    cost = costs_from(roles, must_go, extra, counts)
    starts, states = np.cumsum(counts) - counts, np.full(len(counts), START)
    found = [[] for _ in counts]
    for done in range(0, max(1, int(counts.max(initial=0))), part):
        open_ = np.flatnonzero(counts > done) if done else np.arange(len(counts))
        size = np.minimum(counts[open_] - done, part)
        spread = lambda first, n: np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        turns, rows = spread(starts[open_] + done, size), spread(starts[open_] + open_ + done, size + 1)
        texts, states[open_] = least_audits(cost[rows], roles[turns], must_go[turns], extra[turns], size, states[open_], done + size == counts[open_])
        for i, text in zip(open_, texts):
            found[i].append(text)
    return cost[starts + np.arange(len(counts)), START], [b"".join(f).decode() for f in found]


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's turns together and in order; turns of equal number by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "text")


def filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults, least cost and audit of every conversation.

    Takes conv_id (long, not null), turn, role and text; null roles and texts count as empty, and
    turns without a number come first.  A turn's fault is the first that holds of blank (white space only),
    duplicate (role and text stood earlier) and truncated (ends without `.`, `!` or `?`).
    Blank and duplicate turns have to go.  Returns conv_id, gaps (turn numbers
    missing between the smallest and the largest), blank, duplicate, truncated, illegal
    (neighbours whose roles may not follow each other), cost and audit.  Roles are told by their first letter.

    A conversation is handled by one task, which holds about 100 bytes for each of its turns.
    """
    shown = F.rtrim("text", F.lit(WHITE_SPACE))
    marked = in_order(filled(turns)).select(
        "conv_id", "turn", F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit("sua"), F.left("role", F.lit(1)))).alias("role"), (shown == "").alias("blank"),
        (~F.right(shown, F.lit(1)).isin(".", "!", "?")).alias("cut"),
        F.xxhash64(F.lit(0), "role", "text").alias("h0"), F.xxhash64(F.lit(1), "role", "text").alias("h1"))

    def plan(table: pa.Table) -> pa.RecordBatch:
        ids = table["conv_id"].to_numpy()
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        counts = np.diff(np.append(starts, len(ids)))
        conversation = np.repeat(np.arange(len(counts)), counts)
        total = lambda flags: np.add.reduceat(flags.astype(np.int64), starts)
        roles = table["role"].to_numpy()
        keys = conversation, table["h0"].to_numpy(), table["h1"].to_numpy()
        order = np.lexsort(keys)
        seen = np.zeros(len(ids), bool)
        seen[order[1:]] = np.logical_and.reduce([k[order[1:]] == k[order[:-1]] for k in keys])
        blank = table["blank"].to_numpy()
        duplicate = seen & ~blank
        truncated = table["cut"].to_numpy() & ~blank & ~seen
        same = conversation[1:] == conversation[:-1]
        illegal = np.append(False, same & ~np.isin(10 * roles[:-1] + roles[1:], [12, 23, 32]))
        numbered, number = pc.is_valid(table["turn"]).to_numpy(), pc.fill_null(table["turn"], 0).to_numpy()
        fresh = numbered & np.append(True, ~same | ~numbered[:-1] | (number[1:] != number[:-1]))
        lowest = np.minimum.reduceat(np.where(numbered, number, np.iinfo(np.int64).max), starts)
        highest = np.maximum.reduceat(np.where(numbered, number, np.iinfo(np.int64).min), starts)
        gaps = np.where(total(numbered) > 0, highest - lowest + 1 - total(fresh), 0)
        cost, audit = audits(roles, blank | duplicate, truncated * UNFINISHED, counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (ids[starts], gaps, total(blank), total(duplicate), total(truncated), total(illegal), cost, audit)],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= CHUNK:
                table = pa.Table.from_batches(held)
                ids = table["conv_id"].to_numpy()
                whole = int(np.searchsorted(ids, ids[-1]))
                if whole:
                    yield plan(table.slice(0, whole))
                    held, size = table.slice(whole).to_batches(), len(ids) - whole
        if size:
            yield plan(pa.Table.from_batches(held))

    return marked.mapInArrow(plans, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the plans of `plan_repairs` leave: conv_id, place (from 0), role and text, in order within each partition.

    Added turns have an empty text.  A conversation's audit is sorted before its turns,
    which are then streamed past it.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, state, place, rows = None, "", 0, START, 0, []

        def add(role: str | None, text: str) -> None:
            nonlocal state, place
            state = int(WANTED[state]) if role is None else int(KEPT[state, "sua".index(role[0]) + 1])
            rows.append((conv_id, place, role or ROLES[state], text))
            place += 1

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                add(None, "")
                at += 1

        for batch in batches:
            for key, plan, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if plan is not None:
                    insert()
                    conv_id, audit, at, state, place = key, plan, 0, START, 0
                    continue
                insert()
                edit = audit[at]
                at += 1
                if edit != "D":
                    add(role if edit == "K" else None, text)
            yield turn_batch(rows)
            rows = []
        insert()
        yield turn_batch(rows)

    heads = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    rows = filled(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(heads)
    return in_order(rows.withColumn("later", F.isnull("audit")), "later").select("conv_id", "audit", "role", "text") \
        .mapInArrow(repair, "conv_id long, place long, role string, text string")


def turn_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                      ["conv_id", "place", "role", "text"])


def turn_digests(ordered: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's `role:text` lines; turns have to come in order within each partition."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, state = None, None
        for batch in batches:
            done = []
            for key, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                line = f"{role}:{text}".encode()
                if key == conv_id:
                    state.update(b"\n" + line)
                    continue
                if state:
                    done.append((conv_id, state.hexdigest()))
                conv_id, state = key, hashlib.sha256(line)
            yield digest_batch(done)
        yield digest_batch([(conv_id, state.hexdigest())] if state else [])

    return ordered.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")


def digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The columns of `plan_repairs` and repaired_sha256, the digest of each repaired conversation.

    No turns give no rows.
    """
    plans = materialize(plan_repairs(turns), "repair-plans")
    digests = turn_digests(repaired_turns(turns, plans))
    return plans.join(digests, "conv_id", "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
