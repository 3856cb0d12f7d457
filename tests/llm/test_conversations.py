"""The repair of conversations against a search over all repairs; all turns are made up."""

import heapq
import random
import re
from itertools import count

from subfunnel.llm import conversations as c

SOUND = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def letter(k, turns):
    role, text = turns[k]
    if not text.strip(SPACE) or (role, text) in turns[:k]:
        return "x"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial if text.rstrip(SPACE)[-1] in ".!?" else initial.upper()


def cheapest(word):
    """Uniform-cost search over edits: the cheapest, and of these the first in ASCII order."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(word) and SOUND.fullmatch(roles):
            return cost, audit
        # What matters of the roles so far is whether they are empty, and the last one.
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [(2, "I", at, r) for r in "ua"]
        if at < len(word):
            extra = word[at].isupper()
            steps.append((3, "D", at + 1, ""))
            if word[at] != "x":
                steps += [(extra, "K", at + 1, word[at].lower()), *((2 + extra, "R", at + 1, r) for r in "ua")]
        for more, edit, to, role in steps:
            longer = roles + role
            if re.fullmatch(r"s?(ua)*u?", longer):
                heapq.heappush(queue, (cost + more, audit + edit, to, longer))
    raise AssertionError


def test_scripts_equal_a_search():
    rng = random.Random(1)
    for _ in range(1500):
        word = "".join(rng.choices("suaoSUAOx", k=rng.randint(0, 7)))
        node = c.Node()
        for x in reversed(word):
            node = c.Node(x, node)
        assert (node.costs[0], c.edits_of(node.scripts[0])) == cheapest(word), word


def rows():
    rng = random.Random(2)
    texts = ["Made up.", "So it is!", "Cut off", "", " \t", None, "Why?\n", "nbsp "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    out = []
    for conv in [*range(60), None]:
        out += [(conv, rng.choice([k, k, k, k + 3, None]), rng.choice(roles), rng.choice(texts)) for k in range(rng.randint(1, 9))]
    return out + [(100, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(3000)] + out[:5]


def test_conversations(spark):
    data = rows()
    turns = spark.createDataFrame([(*r, "x", 1) for r in data], SCHEMA + ", audit string, position int")
    plans = {r.conv_id: r for r in c.plan_repairs(turns).collect()}
    repaired = {}
    for r in c.apply_repairs(turns, c.plan_repairs(turns)).collect():
        repaired.setdefault(r.conv_id, []).append((r.position, r.edit, r.role, r.text))
    assert plans.keys() == {r[0] for r in data}
    for conv, plan in plans.items():
        mine = sorted(((t, r or "", x or "") for v, t, r, x in data if v == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        turns_of = [(r, x) for _, r, x in mine]
        word = "".join(letter(k, turns_of) for k in range(len(turns_of)))
        assert plan.truncated == sum(x.isupper() for x in word)
        assert plan.blank == sum(not x.strip(SPACE) for _, x in turns_of)
        assert plan.blank + plan.duplicate == word.count("x")
        assert plan.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns_of, turns_of[1:]))
        numbers = [t for t, _, _ in mine if t is not None]
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert (plan.cost, plan.audit) == cheapest(word)
        found = repaired.get(conv, [])
        assert [p for p, *_ in found] == list(range(len(found)))
        assert SOUND.fullmatch("".join(r[0] for _, _, r, _ in found))
        at, want = count(), []
        for edit in plan.audit:
            if edit == "I":
                want.append("")
            else:
                text = turns_of[next(at)][1]
                want += [text] if edit != "D" else []
        assert [x for *_, x in found] == want


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert c.plan_repairs(turns).count() == 0
    assert c.apply_repairs(turns, c.plan_repairs(turns)).count() == 0
