"""Prefix trees, periodic runs and quality rules against brute-force versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm.boosting import BoostedTrees
from tidemark.llm.periodic import collapse_runs, previous_smaller, run_summary
from tidemark.llm.prefix_tree import prefix_tree
from tidemark.llm.quality import DIRECTIONS, judge_quality, some_labels, statistics_of, train_quality_model

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns that clash with others by case, dots or names used inside.
CLASHING = "doc_id long, text string, TEXT string, `a.b` int, key int, runs string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def repeating() -> list[str | None]:
    rng = random.Random(7)
    texts: list[str | None] = [None, "", " \n", "a", "a " * 5, "a " * 6, "a\tb\n" * 4, "x " + "a b " * 4 + "a y", "é ü " * 30, "a " * 20_000, "\x00 " * 8]
    for _ in range(150):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 40))]
        at, period = rng.randrange(len(words)), rng.randint(1, 7)
        texts.append(" ".join(words[:at] + (words[at : at + period] * 6)[: rng.randint(0, 40)] + words[:9]))
    return texts + texts[-3:]


def test_periodic_runs(spark, repeating):
    rows = [(i, t, "other", 1, 2, "r") for i, t in enumerate(repeating)] + [(None, "b " * 7, None, None, None, None)]
    df = spark.createDataFrame(rows, CLASHING).repartition(2)
    found = collapse_runs(df).cache()
    shown = {r.doc_id: r for r in run_summary(found).collect()}
    assert len(shown) == len(rows) and shown[None].n_runs == 1
    for r in found.filter("doc_id is not null").collect():
        words = WORDS.findall(repeating[r.doc_id] or "")
        want = runs_of(words) if len(words) < 10_000 else [(0, len(words), 1)]
        gone = {k for i, n, q in want for k in range(i + q, i + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(x) for x in r.runs] == want and r.collapsed == collapsed
        s = shown[r.doc_id]
        assert s.runs_sha256 == sha("".join(f"{i},{n},{q}\n" for i, n, q in want)) and s.collapsed_sha256 == sha(collapsed)
        best = min(want, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (s.n_runs, s.start, s.length, s.period) == (len(want), *best)
        assert s.exponent_milli == (1000 * best[1] // best[2] if want else None)
    assert run_summary(collapse_runs(df.limit(0))).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(df, least_times=3)


def test_previous_smaller():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 50, 257):
        values = np.append(-1, rng.integers(0, 6, n))
        assert all(previous_smaller(values)[k] == max(j for j in range(k) if values[j] < values[k]) for k in range(1, n + 1))


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = sorted(c for c in inside if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved, sha(",".join(map(str, ends)))))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [1, 3, 4])
def test_prefix_tree(spark, block):
    rng = random.Random(block)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "é", "go on", "why"]))
    started = [[turn() for _ in range(12)] for _ in range(3)]
    conversations = {c * 1000 - 2000: rng.choice(started)[: rng.randint(0, 12)] + [turn() for _ in range(rng.choice([0, 0, 2]))] for c in range(60)}
    conversations |= {5: [("user", "again")] * 2500, 6: [("user", "again")] * 7}
    rows = [(c, None if d == 0 else 3 * d, r or None, t or None, "x", 1) for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows + [(None, 1, "user", "nobody", "x", 1)], "conv_id long, turn int, role string, text string, TEXT string, `a.b` int")
    everyone = spark.createDataFrame([(c,) for c in [*conversations, *conversations, None]], "conv_id long")
    found = sorted((tuple(r) for r in prefix_tree(df, everyone, block_turns=block).collect()), key=str)
    deep = [r for r in found if r[1] > 20]
    assert [r[1:6] for r in sorted(deep, key=lambda r: r[1])] == [(d, 5, 1, int(d < 2500), 1) for d in range(21, 2501)]
    # The comparison with the plain tree leaves the long conversation's tail out, which adds nothing to any sum.
    conversations[5] = conversations[5][:20]
    want = tree_of(conversations)
    last = lambda r: r[0] == 5 and r[1] == 20
    assert [r for r in found if r[1] <= 20 and not last(r)] == [r for r in want if not last(r)]
    assert prefix_tree(df.limit(0)).count() == 0 and [r[3] for r in prefix_tree(df.limit(0), everyone).collect()] == [len(conversations)]


def test_counts_behind_the_quality_rules(spark):
    rng = random.Random(9)
    line = lambda: " ".join(rng.choice(["ab", "Ünt", "c$", "#", "x|y<"]) for _ in range(rng.randint(0, 12)))
    texts = [None, "", "\n\n", " a \n a \n a ", "w " * 25] + [rng.choice(["\n", "\n ", "\t"]).join(line() for _ in range(rng.randint(1, 9))) for _ in range(80)]
    model = BoostedTrees()
    df = spark.createDataFrame([(i, t, "o", 1, 2, "r") for i, t in enumerate(texts)] + [(None, "a", None, 1, 1, "")], CLASHING)
    found = {r.doc_id: r for r in judge_quality(df, model).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(t or "" for t in texts):
        words = WORDS.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = Counter(x for x in text.split("\n") if WORDS.search(x))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(repeated))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert tuple(found[i])[1:7] == (*want, failed) and found[i].kept == (not failed)
    assert judge_quality(df.limit(0), model).count() == 0


def test_quality_is_learned_and_holds_for_unseen_texts(spark):
    rng = random.Random(4)
    def text(good: int) -> str:
        return " ".join("".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 8))) + rng.choice(["", "", "."] if good else ["***", "", "&&&"]) for _ in range(60))
    make = lambda n: spark.createDataFrame([(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(n)] + [(n, None, None), (n + 1, "a", 7)], "doc_id long, text string, quality int")
    model = train_quality_model(make(300))
    found = {r.doc_id: r for r in judge_quality(make(200), model).collect()}
    assert sum(found[i].kept == (i % 3 > 0) for i in range(200)) >= 196
    untaught = train_quality_model(make(2).filter("quality = 1"))
    assert judge_quality(make(30), untaught).filter("kept").count() == 30
    assert some_labels(make(300), most_rows=100).count() < 150 and some_labels(make(9)).count() == 11


def test_influence_keeps_its_direction():
    rng = np.random.default_rng(5)
    rows = rng.random((3000, 3))
    truth = (np.sin(9 * rows[:, 0]) + rows[:, 1] + 0.3 * rng.normal(size=3000) > 0.5).astype(float)
    model = BoostedTrees().fit(rows, truth, [-1, 1, 0])
    free = BoostedTrees().fit(rows, truth, [0, 0, 0])
    assert ((free.probability(rows) > 0.5) == truth).mean() > 0.88
    for column, direction in ((0, -1), (1, 1)):
        moved = np.repeat(rows[:40], 50, axis=0)
        moved[:, column] = np.tile(np.linspace(0, 1, 50), 40)
        steps = np.diff(model.probability(moved).reshape(40, 50), axis=1)
        assert (direction * steps >= -1e-12).all() and (direction * steps).max() > 0.01


def test_statistics_have_a_column_for_each_direction():
    counts, seen = statistics_of(pa.array(["a b", ""]))
    assert seen.shape == (2, len(DIRECTIONS)) and np.isfinite(seen).all() and counts["n_words"].tolist() == [2, 0]
