"""Repairs conversations whose turns are missing, repeated, blank or spoken by the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Every turn becomes one letter, its role and its
fault, and every conversation the word of its letters. The words of all
conversations form one automaton that shares their endings: a node stands for
an ending, whichever conversations have it. Cost and edits from there to the end
are worked out once per node and grammar state. Words are sorted from the end, so each task
meets equal endings one after another and keeps only the current path.

Edits: keep (K) costs 0, changing the role to user or assistant (R) 2, deleting
(D) 3, inserting an empty user or assistant turn (I) 2. Blank and repeated
turns have to be deleted; a truncated one that stays costs 1 more. Among
equally cheap repairs the first in ASCII order is taken.

Turns are ordered by ``turn``, missing numbers first, and equal numbers by role
and text. A missing or white-space text is blank, a missing role is none of the
known ones, a missing ``conv_id`` is one conversation. Repeated rows are repeated turns. Texts are never
held together: turns of any length or number stream through a task in order, and
only one letter per turn is gathered for a conversation. Other columns are ignored.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACES = " \t\n\x0b\f\r"
ENDS = [".", "!", "?"]

KEEP, CHANGE_ROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, CHANGE_ROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# Letters of turns: a role's initial (o: another role), a capital if the text is truncated.
GONE = "x"  # blank or repeated
# Grammar: what may follow in each state. Conversations may end at the start and after an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = [{"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER}]
# The one turn that can be inserted, or made of another, in each state.
WANTED = ["user", "user", "assistant", "user"]
FINAL = (START, AFTER_ASSISTANT)

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]

# Edits from a node to the end: the first letter and the edits after it, shared between all words with this ending.
Script = tuple[str, "Script"] | None


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def find_faults(turns: DataFrame) -> DataFrame:
    """Counts of gaps and faults per conversation, and ``word``, a letter per turn."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ordered = Window.partitionBy("conv_id").orderBy(*_order(), "copy")
    initial = F.left("role", F.lit(1))
    before = F.lag("initial").over(ordered)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = (
        F.when(F.btrim("text", F.lit(SPACES)) == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1)).isin(ENDS), "truncated")
    )
    marked = (
        _turns(turns)
        .repartition("conv_id")
        .withColumn("copy", F.row_number().over(same))
        .withColumns({"initial": initial, "letter": letter, "fault": fault})
        .select(
            "conv_id", "turn", "fault",
            F.row_number().over(ordered).alias("position"),
            F.when(F.col("fault") == "truncated", F.upper("letter")).when(F.col("fault").isNotNull(), GONE).otherwise(F.col("letter")).alias("letter"),
            (~F.concat(before, "initial").isin("su", "ua", "au")).alias("illegal"),
            (~F.col("turn").eqNullSafe(F.lag("turn").over(ordered))).alias("new_turn"),
        )
    )
    letters = F.array_sort(F.collect_list(F.struct("position", "letter")))
    return marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new_turn") & F.col("turn").isNotNull()), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("word"),
    )


class Node:
    """An ending that words share: the cheapest cost and edits from each grammar state to the end."""

    __slots__ = ("costs", "scripts")

    def __init__(self, letter: str = "", after: "Node | None" = None):
        steps: list[dict[str, tuple[int, Script]]] = []
        for state in range(4):
            found: dict[str, tuple[int, Script]] = {}
            if after is None:
                if state in FINAL:
                    found[""] = 0, None
            else:
                found[DELETE] = COSTS[DELETE] + after.costs[state], after.scripts[state]
                if letter != GONE:
                    extra = TRUNCATED_COST if letter.isupper() else 0
                    to = NEXT[state].get(letter.lower())
                    if to is not None:
                        found[KEEP] = extra + after.costs[to], after.scripts[to]
                    to = NEXT[state][WANTED[state][0]]
                    found[CHANGE_ROLE] = COSTS[CHANGE_ROLE] + extra + after.costs[to], after.scripts[to]
            steps.append(found)
        self.costs = [min((c for c, _ in found.values()), default=1 << 60) for found in steps]
        inserted = [NEXT[state][WANTED[state][0]] for state in range(4)]
        for _ in range(3):  # more insertions in a row never help
            self.costs = [min(c, COSTS[INSERT] + self.costs[to]) for c, to in zip(self.costs, inserted)]
        self.scripts: list[Script] = [None] * 4
        for state in sorted(range(4), key=self.costs.__getitem__):  # an insertion leads to a cheaper state
            found = steps[state] | {INSERT: (COSTS[INSERT] + self.costs[inserted[state]], self.scripts[inserted[state]])}
            edit = min(e for e, (cost, _) in found.items() if cost == self.costs[state])
            self.scripts[state] = (edit, found[edit][1]) if edit else None


def edits_of(script: Script) -> str:
    """The letters of a script."""
    out = []
    while script:
        out.append(script[0])
        script = script[1]
    return "".join(out)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds cost and edits to words sorted from the end; ``path`` holds the nodes of the current word's endings."""
    path, ending, edits = [Node()], "", edits_of(Node().scripts[START])
    for batch in batches:
        costs, audits = [], []
        for word in batch.column(batch.schema.get_field_index("ending")).to_pylist():
            if word != ending:
                shared = next((k for k, (a, b) in enumerate(zip(word, ending)) if a != b), min(len(word), len(ending)))
                del path[shared + 1 :]
                for letter in word[shared:]:
                    path.append(Node(letter, path[-1]))
                ending, edits = word, edits_of(path[-1].scripts[START])
            costs.append(path[-1].costs[START])
            audits.append(edits)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(audits, pa.string())], [*batch.schema.names[:-1], "cost", "audit"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation: gaps and faults, the cost of the cheapest repair and ``audit``, its edits in order."""
    words = find_faults(turns).select("conv_id", *COUNTS, F.reverse("word").alias("ending"))
    # The id spreads a word that very many conversations share.
    ordered = words.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_solve, ", ".join([f"conv_id {kind}", *(f"{c} long" for c in COUNTS), "cost long, audit string"]))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; every conversation comes as its edits and then its turns in order."""
    edits, at, state, position = "", 0, START, 0
    conversation = None
    for batch in batches:
        out: list[tuple] = []

        def insertions() -> None:
            nonlocal at, state, position
            while at < len(edits) and edits[at] == INSERT:
                out.append((conversation, position, INSERT, WANTED[state], ""))
                state, at, position = NEXT[state][WANTED[state][0]], at + 1, position + 1

        for conv_id, audit, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                edits, at, state, position, conversation = audit, 0, START, 0, conv_id
            else:
                edit, at = edits[at], at + 1
                if edit != DELETE:
                    role = WANTED[state] if edit == CHANGE_ROLE else role
                    out.append((conv_id, position, edit, role, text))
                    state, position = NEXT[state][role[0]], position + 1
            insertions()
        columns = list(zip(*out)) or [()] * 5
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "position", "edit", "role", "text"])


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``conv_id``, ``position`` from 0, ``edit`` (K, R or I), ``role`` and ``text``.

    ``plans`` are those of ``plan_repairs`` for the same turns. The turns of a
    conversation stand one after another, in order, in one partition.
    """
    scripts = plans.select("conv_id", "audit")
    both = scripts.unionByName(_turns(turns), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_apply, f"conv_id {kind}, position long, edit string, role string, text string")
