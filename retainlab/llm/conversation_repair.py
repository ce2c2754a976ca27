"""Repair the order of roles in conversations with the fewest edits.

Every turn becomes one symbol: who speaks and what is wrong with the text. A conversation may hold one
system turn at its start, and then users and assistants in turn, the assistant last. A small automaton
knows this order, and each symbol has a matrix of the cheapest edits that lead from one of its states to
another. Matrices multiply with sums for costs and the least for choices, so frequent neighbours are
joined to rules (as Re-Pair does), whose matrix is worked out once for all conversations that hold them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Turns that are put in order at once before a conversation's symbols are strung together.
STRETCH = 4096
#: Rules that one Python worker keeps.
MOST_RULES = 50_000
WHITE = " \t\n\v\f\r"

OK, CUT_SHORT, DUPLICATE, BLANK = range(4)
#: Initials of the roles that have a place in a conversation; others are counted behind them.
ROLES = "sua"
KEEP, REROLE, INSERT, DELETE, UNFINISHED = 0, 2, 2, 3, 1

# States: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ENDS = (START, ASSISTANT)


class Edits:
    """A cost with its edits: two halves, put together to one text only when it is asked for."""

    __slots__ = ("cost", "left", "right", "_text")

    def __init__(self, cost: int, text: str | None = None, left: Edits | None = None, right: Edits | None = None):
        self.cost, self._text, self.left, self.right = cost, text, left, right

    @property
    def text(self) -> str:
        if self._text is None:
            self._text = self.left.text + self.right.text
            self.left = self.right = None
        return self._text


Matrix = list[dict[int, Edits]]


def best(choices: Iterable[Edits]) -> Edits:
    """The cheapest choice; of equally cheap ones the first in ASCII order."""
    found = None
    for x in choices:
        if found is None or x.cost < found.cost or (x.cost == found.cost and x.text < found.text):
            found = x
    return found


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest edits for two stretches of a conversation, one behind the other."""
    out = []
    for row in first:
        ways: dict[int, list[Edits]] = {}
        for middle, a in row.items():
            for end, b in second[middle].items():
                ways.setdefault(end, []).append(Edits(a.cost + b.cost, None, a, b))
        out.append({end: best(x) for end, x in ways.items()})
    return out


def _insertions() -> Matrix:
    """The fewest turns that lead from each state to the others."""
    out: Matrix = []
    for start in range(4):
        row, at, cost = {start: Edits(0, "")}, start, 0
        while True:
            at = ASSISTANT if at == USER else USER
            cost += INSERT
            if at in row:
                break
            row[at] = Edits(cost, "I" * (cost // INSERT))
        out.append(row)
    return out


INSERTIONS = _insertions()


def symbol_matrix(symbol: int) -> Matrix:
    """The edits of one turn, with turns inserted behind it."""
    role, fault = divmod(symbol, 4)
    out: Matrix = []
    for state in range(4):
        ways = {state: [Edits(DELETE, "D")]}
        if fault in (OK, CUT_SHORT):
            extra = UNFINISHED if fault == CUT_SHORT else 0
            for initial, steps in STEPS.items():
                if state in steps and initial == ROLES[role:role + 1]:
                    ways.setdefault(steps[state], []).append(Edits(KEEP + extra, "K"))
                if state in steps and initial != "s":
                    ways.setdefault(steps[state], []).append(Edits(REROLE + extra, "R"))
        out.append({end: best(x) for end, x in ways.items()})
    return product(out, INSERTIONS)


class Grammar:
    """Rules for pairs of neighbouring symbols, and the matrix of each symbol."""

    def __init__(self) -> None:
        self.matrices = [symbol_matrix(x) for x in range(16)]
        self.rules: dict[tuple[int, int], int] = {}

    def rule(self, left: int, right: int) -> int:
        found = self.rules.get((left, right))
        if found is None:
            found = self.rules[left, right] = len(self.matrices)
            self.matrices.append(product(self.matrices[left], self.matrices[right]))
        return found

    def compress(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """The sequences with frequent pairs replaced by rules, until no pair occurs twice.

        One round replaces many pairs: the most frequent first, each only if no other of this round shares
        a symbol with it. So their places never overlap, but for runs of one symbol, which are paired from
        the left.
        """
        owner = np.repeat(np.arange(len(sequences)), [len(x) for x in sequences])
        flat = np.concatenate([np.zeros(0, np.int64), *sequences]).astype(np.int64)
        while len(flat) > 1:
            pairs = np.where(owner[1:] == owner[:-1], flat[:-1] << 32 | flat[1:], -1)
            kinds, counts = np.unique(pairs, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            order = order[(counts[order] > 1) & (kinds[order] >= 0)]
            if not len(order):
                break
            taken: set[int] = set()
            chosen: dict[int, int] = {}
            for pair in kinds[order].tolist():
                left, right = pair >> 32, pair & 0xFFFFFFFF
                if left not in taken and right not in taken:
                    taken |= {left, right}
                    chosen[pair] = self.rule(left, right)
            keys = np.array(sorted(chosen))
            slot = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
            hit = keys[slot] == pairs
            twin = hit & (flat[:-1] == flat[1:])
            places = np.arange(len(pairs))
            run_start = np.maximum.accumulate(np.where(twin & ~np.concatenate([[False], twin[:-1]]), places, 0))
            hit &= ~twin | ((places - run_start) % 2 == 0)
            at = np.flatnonzero(hit)
            flat[at] = np.array([chosen[k] for k in keys.tolist()])[slot[at]]
            left_over = np.ones(len(flat), bool)
            left_over[at + 1] = False
            flat, owner = flat[left_over], owner[left_over]
        return np.split(flat, np.searchsorted(owner, np.arange(1, len(sequences))))

    def solve(self, sequences: Sequence[np.ndarray]) -> list[Edits]:
        """The cheapest edits that give each sequence a right order of roles."""
        out = []
        for symbols in self.compress(sequences):
            left = symbols.tolist()
            while len(left) > 1:
                left = [self.rule(*left[i:i + 2]) if i + 1 < len(left) else left[i] for i in range(0, len(left), 2)]
            whole = self.matrices[left[0]] if left else [{x: Edits(0, "")} for x in range(4)]
            out.append(best(product(INSERTIONS[START:START + 1], whole)[0][x] for x in ENDS))
        return out


def _role_number(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    return F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)


def _turns(turns: DataFrame) -> DataFrame:
    """The four columns; a null role or text is empty. ``digest`` puts different texts of one turn in order."""
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text), with its faults and repair.

    Turns are taken by number, null first; those of one number by role and then in a fixed order. A turn is
    ``blank`` without a visible character, else a ``duplicate`` if its role and text came before, else
    ``truncated`` if its last visible character is none of ``.!?``. ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles may not follow each other. ``audit`` has one letter for each edit of
    the cheapest repair: Keep, Rerole, Delete, Insert; ``cost`` is its price. Null roles and texts are empty,
    rows without a conv_id form one conversation, repeated rows are duplicates, and other columns are not
    read. Turns of one conversation are packed in stretches, to one character each.
    """
    visible = F.rtrim("text", F.lit(WHITE))
    fault = F.when(visible == "", BLANK).when(F.right(visible, F.lit(1)).isin(".", "!", "?"), OK).otherwise(CUT_SHORT)
    content = ["conv_id", "role", "digest"]
    rows = _turns(turns).groupBy(*content, "turn").agg(F.max(fault).alias("fault"), F.count("*").cast("int").alias("n"), F.lit(False).alias("new"))
    order = F.struct(F.col("turn").isNotNull(), "turn")
    first = rows.groupBy(*content).agg(F.min(order).alias("at")).select(*content, F.col("at.turn").alias("turn"), F.lit(0).alias("fault"), F.lit(0).alias("n"), F.lit(True).alias("new"))
    marked = rows.unionByName(first).groupBy(*content, "turn").agg(*[F.max(c).alias(c) for c in ("fault", "n", "new")])

    def symbol(fault: Column) -> Column:
        return F.substring(F.lit("ABCDEFGHIJKLMNOP"), _role_number(F.col("role")) * 4 + fault + 1, F.lit(1))

    repeated = symbol(F.greatest("fault", F.lit(DUPLICATE)))
    symbols = F.when(F.col("new"), F.concat(symbol(F.col("fault")), F.repeat(repeated, F.col("n") - 1))).otherwise(F.repeat(repeated, F.col("n")))
    stretches = marked.groupBy("conv_id", F.floor(F.col("turn") / STRETCH).alias("stretch")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "digest", symbols.alias("symbols")))), lambda x: x["symbols"]), "").alias("symbols"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"))
    whole = stretches.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("stretch", "symbols"))), lambda x: x["symbols"]), "").alias("symbols"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in counts], T.StructField("audit", T.StringType())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar()
        legal = np.isin(np.arange(16), [1, 6, 9]).reshape(4, 4)  # su, ua and au
        for batch in batches:
            distinct = batch.column(2).dictionary_encode()
            sequences = [np.frombuffer(x.encode(), np.uint8).astype(np.int64) - 65 for x in distinct.dictionary.to_pylist()]
            if len(grammar.matrices) > MOST_RULES:
                grammar = Grammar()
            found = grammar.solve(sequences)
            faults = np.array([np.bincount(x % 4, minlength=4) for x in sequences]).reshape(-1, 4)
            illegal = [int((~legal[x[:-1] // 4, x[1:] // 4]).sum()) for x in sequences]
            columns = [pa.array(faults[:, x]) for x in (BLANK, DUPLICATE, CUT_SHORT)]
            columns += [pa.array(illegal, pa.int64()), pa.array([x.cost for x in found], pa.int64()), pa.array([x.text for x in found], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[x.take(distinct.indices) for x in columns]], names=schema.names)

    return whole.select("conv_id", "gaps", "symbols").mapInArrow(repaired, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that are left and those that are inserted: (conv_id, place, turn, role, text).

    ``repairs`` is what ``plan_repairs`` gives for ``turns``. The rows of a conversation lie behind each
    other in one partition, in order of ``place``. Each audit is sorted in front of its turns, so a worker
    holds one audit and one batch of turns, however long the conversation is.
    """
    audits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("string").alias("digest"))
    ordered = _turns(turns).unionByName(audits).withColumn("known", F.when(F.col("digest").isNotNull(), F.col("turn").isNotNull())) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "known", "turn", "role", "digest")
    schema = T.StructType([turns.schema["conv_id"], T.StructField("place", T.LongType()), T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, place, state = None, "", 0, 0, START
        for batch in batches:
            out: list[tuple] = []

            def put(turn, role: str, text: str) -> None:
                nonlocal place, state
                out.append((conv, place, turn, role, text))
                place, state = place + 1, STEPS[role[0]][state]

            def insert() -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    put(None, "assistant" if state == USER else "user", "")
                    at += 1

            for key, turn, role, text, known in zip(*(x.to_pylist() for x in batch.columns)):
                if known is None:
                    conv, audit, at, place, state = key, text, 0, 0, START
                else:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        put(turn, role if edit == "K" else "assistant" if state == USER else "user", text)
                insert()
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out) if out else [()] * 5, types)], names=schema.names)

    return ordered.select("conv_id", "turn", "role", "text", "known").mapInArrow(edited, schema)


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation that ``repaired_turns`` gives.

    It relies on the order of these rows, so it takes them directly, not read back from a file. Batches are
    digested as they come, so no conversation is held whole.
    """
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running, kind = None, None, None
        for batch in batches:
            done: list[tuple] = []
            kind = batch.schema.field(0).type
            for key, place, role, text in zip(*(x.to_pylist() for x in batch.columns)):
                if place == 0:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = key, hashlib.sha256()
                running.update((f"\n{role}:{text}" if place else f"{role}:{text}").encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], t) for i, t in enumerate((kind, pa.string()))], names=schema.names)
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([running.hexdigest()])], names=schema.names)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digested, schema)
