"""Repair of conversation structure with the fewest edits.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn.  Blank turns, turns whose role and text came earlier, turns that
break off and roles out of order are counted, and the cheapest edits that restore the
order are found by depth-first branch and bound: each turn is kept (K), deleted (D)
or given another role (R), and empty turns may be inserted (I).  Among equally cheap
repairs the one whose edits come first in ASCII order is taken.

The turns of a conversation are read twice, in order: first their faults (some fifty
bytes a turn), from which the edits follow, then their texts, which pass through in
batches.  So a conversation of any length needs no room for its texts.

Turns are ordered by ``turn``, nulls first, then by role and text.  A null role matches no role, a null text is blank,
null keys form one conversation.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, RELABEL, INSERT, BREAK_OFF = 3, 2, 2, 1  # costs; the last is that of a turn left broken off
WHITE_SPACE = " \t\n\x0b\f\r"
NAMES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
# Role initials that may follow the last one; the empty text is the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = tuple(FOLLOWERS)
UNREACHABLE = float("inf")
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
REPORT_COLUMNS = [part.split()[0] for part in REPORT.split(", ")]


def steps(turn: tuple[str, str] | None, last: str) -> Iterator[tuple[str, int, int, str]]:
    """Possible edits at ``turn`` (initial, fault) after the role ``last``, in ASCII order.

    Each is (edit, cost, turns used up, new last role); at the end ``turn`` is None.
    """
    wanted = FOLLOWERS[last][-1]
    if turn is not None:
        yield "D", DELETE, 1, last
    yield "I", INSERT, 0, wanted
    if turn is not None and turn[1] not in ("blank", "duplicate"):
        extra = BREAK_OFF if turn[1] == "truncated" else 0
        if turn[0] and turn[0] in FOLLOWERS[last]:
            yield "K", extra, 1, turn[0]
        yield "R", RELABEL + extra, 1, wanted


def suffix_bounds(turns: list[tuple[str, str]]) -> list[dict[str, float]]:
    """Least cost of the turns from each position on, by the last role before it."""
    bound = {last: 0 if last in ("", "a") else UNREACHABLE for last in STATES}
    bounds = []
    for turn in [None, *reversed(turns)]:
        later = bound
        bound = {last: min((cost + later[after] for _, cost, used, after in steps(turn, last) if used),
                           default=later[last]) for last in STATES}
        for _ in STATES:  # insertions lead to other roles at the same position
            bound = {last: min(bound[last], INSERT + bound[FOLLOWERS[last][-1]]) for last in STATES}
        bounds.append(bound)
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair of ``turns`` (role initial, fault).

    Prefixes wait on a stack.  One is dropped when its cost and the least cost of the
    turns left exceed the best repair so far, or when an equally cheap one has come to
    the same position and role before: prefixes of equal promise are taken in ASCII
    order, so that one's edits come first.
    """
    bounds = suffix_bounds(turns)
    best_cost, best = UNREACHABLE, None
    reached: list[dict[str, int]] = [{} for _ in bounds]
    stack = [(0, "", 0, None)]
    while stack:
        at, last, cost, path = stack.pop()
        if cost + bounds[at][last] > best_cost or reached[at].get(last, UNREACHABLE) <= cost:
            continue
        reached[at][last] = cost
        if at == len(turns) and last in ("", "a"):
            if cost < best_cost:
                best_cost, best = cost, path
            continue
        ahead = [(cost + price + bounds[at + used][after], edit, at + used, after, cost + price)
                 for edit, price, used, after in steps(turns[at] if at < len(turns) else None, last)]
        for _, edit, place, after, price in sorted(ahead, reverse=True):
            stack.append((place, after, price, (path, edit)))
    edits = []
    while best is not None:
        best, edit = best
        edits.append(edit)
    return int(best_cost), "".join(reversed(edits))


class Conversation:
    """Faults of one conversation's turns, then its repaired turns as texts arrive."""

    def __init__(self, key):
        self.key = key
        self.turns: list[tuple[str, str]] = []
        self.seen: set[str] = set()
        self.low = self.high = None
        self.numbers = self.illegal = self.cost = self.used = 0
        self.edits: str | None = None
        self.last = ""
        self.digest = hashlib.sha256()
        self.repaired = 0

    def note(self, number: int | None, role: str, tail: str, content: str) -> None:
        """Take in a turn: its number, role, last character that is no white space, and content hash."""
        if number is not None:
            self.numbers += number != self.high
            self.low, self.high = number if self.low is None else self.low, number
        fault = ("blank" if not tail else "duplicate" if content in self.seen
                 else "" if tail in ".!?" else "truncated")
        self.seen.add(content)
        if self.turns:
            self.illegal += self.turns[-1][0] + role[:1] not in LEGAL
        self.turns.append((role[:1], fault))

    def emit(self, role: str, text: str) -> tuple[str, str]:
        self.digest.update(f"{chr(10) if self.repaired else ''}{role}:{text}".encode("utf-8", "replace"))
        self.repaired += 1
        self.last = role[:1]
        return role, text

    def inserted(self) -> Iterator[tuple[str, str]]:
        """Turns inserted at the present position."""
        if self.edits is None:
            self.cost, self.edits = cheapest_edits(self.turns)
            self.seen.clear()
        while self.used < len(self.edits) and self.edits[self.used] == "I":
            self.used += 1
            yield self.emit(NAMES[FOLLOWERS[self.last][-1]], "")

    def repair(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """Repaired turns up to and with the next one."""
        yield from self.inserted()
        edit = self.edits[self.used]
        self.used += 1
        if edit != "D":
            yield self.emit(role if edit == "K" else NAMES[FOLLOWERS[self.last][-1]], text)

    def report(self) -> tuple:
        faults = [fault for _, fault in self.turns]
        gaps = self.high - self.low + 1 - self.numbers if self.numbers else 0
        return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), self.illegal,
                self.cost, self.edits, self.digest.hexdigest())


def plain(column: pd.Series) -> list:
    """Integers or texts, with nulls as None; pandas holds integers beside nulls as floats."""
    return [None if pd.isna(v) else int(v) if isinstance(v, float) else v for v in column]


def _walk(conversations: DataFrame, key: str, turn: str, role: str, text: str, turns: bool) -> DataFrame:
    """Repaired turns, or a report per conversation, from one pass over sorted turns."""
    said, who = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    order = Window.partitionBy("key").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = (conversations.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                                 who.alias("role"), said.alias("text"))
            .withColumn("at", F.row_number().over(order))
            .select("key", "turn", "role", "at",
                    F.md5(F.concat_ws("\x00", "role", "text")).alias("content"),
                    F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1).alias("tail"),
                    F.explode(F.array(F.struct(F.lit(0).alias("reading"), F.lit(None).alias("text")),
                                      F.struct(F.lit(1).alias("reading"), F.col("text")))).alias("r"))
            .select("key", "turn", "role", "at", "content", "tail", "r.*")
            .sortWithinPartitions("key", "reading", "at"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["key", "position", "role", "text"] if turns else ["key", *REPORT_COLUMNS]
        now: Conversation | None = None
        out: list[tuple] = []

        def put(found: Iterator[tuple[str, str]]) -> None:
            for who, said in found:
                if turns:
                    out.append((now.key, now.repaired - 1, who, said))

        def close() -> None:
            put(now.inserted())
            if not turns:
                out.append((now.key, *now.report()))

        for batch in batches:
            for name, reading, number, who, said, content, tail in zip(
                    plain(batch["key"]), batch["reading"], plain(batch["turn"]), batch["role"],
                    batch["text"], batch["content"], batch["tail"], strict=True):
                if now is None or now.key != name:
                    if now is not None:
                        close()
                    now = Conversation(name)
                if reading == 0:
                    now.note(number, who, tail, content)
                else:
                    put(now.repair(who, said))
            yield pd.DataFrame(out, columns=columns)
            out.clear()
        if now is not None:
            close()
            yield pd.DataFrame(out, columns=columns)

    kind = conversations.schema[key].dataType.simpleString()
    result = "position long, role string, text string" if turns else REPORT
    return rows.mapInPandas(run, f"key {kind}, {result}").withColumnRenamed("key", key)


def repaired_turns(conversations: DataFrame, key: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The turns of every repaired conversation: (key, position from 0, role, text)."""
    return _walk(conversations, key, turn, role, text, turns=True)


def repair_report(conversations: DataFrame, keys: DataFrame | None = None, key: str = "conv_id",
                  turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults, edits and the repaired dialogue's SHA-256, a row per conversation.

    ``gaps`` counts turn numbers missing between the lowest and the highest, ``illegal``
    neighbouring turns whose roles may not follow each other.  A turn counts for its first
    fault.  The digest is that of ``role:text`` lines.  ``keys`` (key) names conversations that
    are reported even if none of their turns are left.
    """
    found = _walk(conversations, key, turn, role, text, turns=False)
    if keys is None:
        return found
    numbers = [c for c in REPORT_COLUMNS if c not in ("audit", "repaired_sha256")]
    absent = (keys.select(F.col(key)).distinct()
              .select(key, *[F.lit(0).cast("long").alias(c) for c in numbers], F.lit("").alias("audit"),
                      F.lit(hashlib.sha256().hexdigest()).alias("repaired_sha256"), F.lit(False).alias("held")))
    # A conversation's own report outranks the empty one.
    return (found.withColumn("held", F.lit(True)).unionByName(absent).groupBy(key)
            .agg(F.max_by(F.struct(*REPORT_COLUMNS), "held").alias("r")).select(key, "r.*"))
