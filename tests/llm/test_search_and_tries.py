"""Ranked search, similar texts and conversation tries against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.llm.conversation_trie import prefix_trie
from salesmart.llm.lexical_search import ranked_documents, sharing_graph
from salesmart.llm.signature_join import fewest_matches, similar_documents

DOCS = "doc_id long, text string, rank string, node int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(luck: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{int(words * luck.random() ** 2)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts with near copies, repeated rows, nulls, other scripts and a very long text."""
    luck = random.Random(12)
    rows = [(i, made_up(luck, luck.randint(1, 90)), "x", i % 3) for i in range(150)]
    base = made_up(luck, 120, 5000).split()
    for i in range(60):
        copy = list(base)
        for at in luck.sample(range(120), luck.randint(0, 9)):
            copy[at] = f"z{luck.randint(0, 50)}"
        rows.append((1000 + i, " ".join(copy), None, None))
    odd = [None, "", " \n", "One", "ONE", "two words", "Two\twords", "É été W1_w2", "字字 w1,w2;W3", made_up(luck, 30_000)]
    rows += [(2000 + i, t, "x", 1) for i, t in enumerate(odd)] + [(3, rows[3][1], "x", 0), (None, "w1 w2 w3 w4", "x", 1)]
    return rows


def plain_ranking(docs: list[tuple], items: dict, best: int) -> list[tuple]:
    counts = [(d[0], Counter(TERM.findall(folded(d[1])))) for d in docs]
    counts = [(d, c, sum(c.values())) for d, c in counts if c]
    n_docs, length = len(counts), sum(n for *_, n in counts)
    holding = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items.items():
        terms = set(TERM.findall(folded(text)))
        scored = []
        for d, c, n in counts:
            m = 50 + 50 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if t in c)
            if score:
                scored.append((-score, d is None, d or 0, d))
        out += [(item, i, s[3], -s[0]) for i, s in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


def test_ranked_documents_equal_brute_force(spark, rows):
    luck = random.Random(7)
    items = {i: made_up(luck, 12) for i in range(25)} | {90: "ONE été 字字", 91: "", 92: "absent", 93: None, None: "w1 w2"}
    found = ranked_documents(spark.createDataFrame(rows, DOCS).repartition(5), spark.createDataFrame([*items.items()], "item_id int, text string"), best=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(rows, items, 7)


def test_shared_term_sets_add_up_to_the_items():
    luck = random.Random(1)
    groups = [luck.sample(range(60), 6) for _ in range(8)]
    items = [set(sum(luck.sample(groups, 3), [])) for _ in range(40)] + [set()]
    shared, parts = sharing_graph(items, 60)

    def terms(node: int) -> list[int]:
        return [node] if node < 60 else sum(map(terms, shared[node - 60]), [])

    assert [sorted(sum(map(terms, row), [])) for row in parts] == [sorted(i) for i in items]
    # Sets that several items share are added up once.
    assert len(shared) + sum(map(len, parts)) < 0.6 * sum(map(len, items))


def plain_components(docs: list[tuple], shingle: int, percent: int) -> list[tuple]:
    sets = []
    for d in docs:
        words = folded(d[1]).encode().split()
        sets.append({tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    root = list(range(len(docs)))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and 100 * common >= percent * (len(a) + len(sets[j]) - common):
                root[max(top(i), top(j))] = min(top(i), top(j))
    least = defaultdict(list)
    for i, d in enumerate(docs):
        if d[0] is not None:
            least[top(i)].append(d[0])
    ids = [min(least[top(i)], default=None) if sets[i] else d[0] for i, d in enumerate(docs)]
    return sorted([(d[0], len(s), c, d[0] == c) for d, s, c in zip(docs, sets, ids)], key=str)


@pytest.mark.parametrize("most", [10_000, 3], ids=["counted", "values_of_many_texts"])
@pytest.mark.parametrize("block", [4_000_000, 900], ids=["one_part", "families_in_parts"])
def test_similar_documents_equal_brute_force(spark, rows, monkeypatch, most, block):
    monkeypatch.setattr("salesmart.llm.signature_join.MOST_POSTED", most)
    monkeypatch.setattr("salesmart.llm.signature_join.BLOCK_SHINGLES", block)
    found = similar_documents(spark.createDataFrame(rows, DOCS), shingle=3, percent=85)
    assert sorted(map(tuple, found.collect()), key=str) == plain_components(rows, 3, 85)


def test_fewest_matches_rise_with_the_similarity():
    found = [fewest_matches(p) for p in (10, 50, 80, 85, 95, 100)]
    assert found == sorted(found) and found[0] >= 1 and found[-1] == 64


def plain_trie(turns: list[tuple], others: list[int]) -> list[tuple]:
    said = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple((r, t) for *_, r, t in sorted(rows)) for c, rows in said.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, rows in said.items():
        for d in range(len(rows) + 1):
            members[rows[:d]].append(conv)
            if d:
                children[rows[:d - 1]].add(rows[:d])
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        words = (len(own) - 1) * len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += words
    return sorted([(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node],
                    saved[node], hashlib.sha256(",".join(str(c) for c in sorted(own) if len(said[c]) == len(node)).encode()).hexdigest())
                   for node, own in members.items()], key=str)


@pytest.mark.parametrize("block", [1, 3, 4])
def test_trie_equals_brute_force(spark, block):
    luck = random.Random(block)
    # Invented chat turns; many conversations begin alike, and some hold nulls or no turns.
    turns = []
    for conv in range(120):
        kind = luck.choice([0, 0, 0, 1, 2])
        for turn in range(luck.randint(0, 11)):
            text = f"turn {turn} of kind {kind}" if turn < luck.randint(2, 11) else luck.choice(["yes", "no", None, ""])
            turns.append((conv, turn if turn else None, "user" if turn % 2 else None, text))
    turns += [(None, 1, "user", "of no conversation"), (500, 1, "user", "long " * 20_000), (501, 1, "user", "twice"), (501, 1, "user", "twice")]
    luck.shuffle(turns)
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn int, role string, text string, depth int, node string")
    everyone = [*range(120), 500, 501, 900]
    ids = spark.createDataFrame([(c,) for c in everyone], "conv_id long")
    found = prefix_trie(table, ids, block=block)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(turns, everyone)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert ranked_documents(docs, items).count() == 0
    assert ranked_documents(spark.createDataFrame([(1, "a", "x", 1)], DOCS), items.where("false")).count() == 0
    assert similar_documents(docs).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(turns).count() == 0
    alone = prefix_trie(turns, spark.range(2).select(F.col("id").alias("conv_id"))).collect()
    assert [tuple(r)[:7] for r in alone] == [(0, 0, None, 2, 0, 1, 0)]
