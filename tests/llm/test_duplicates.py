"""Exact and near duplicates and repeated passages against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salesmart.operators.components import components
from salesmart.llm.exact_duplicates import LARGEST, chunks, drop_exact_duplicates, exact_duplicates
from salesmart.llm.near_duplicates import block_masks, drop_near_duplicates, link_groups, link_near, near_duplicates, simhash
from salesmart.llm.repeated_passages import remove_repeats, sentences

SCHEMA = "doc_id long, text string, kept string, id int"


def prose(seed: int, n: int) -> str:
    luck = random.Random(seed)
    words = ["".join(luck.choices("abcdefgh", k=luck.randint(2, 7))) for _ in range(n)]
    return " ".join(w + luck.choice(["", "", "", "", ".", ",", ".\n"]) for w in words)


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    """Made-up texts with copies, blanks, nulls, repeated rows and clashing column names."""
    long = prose(1, 9000)
    rows = [(1, "a b c", "x", 1), (2, "abc", "x", 1), (3, "a\tb\nc\x0b", None, 2), (3, "a\tb\nc\x0b", None, 2),
            (4, None, "x", None), (5, "", "x", 1), (6, " \n", "x", 1), (None, "abc", "y", 1), (None, None, None, None),
            (7, long, "x", 1), (8, long.replace(" ", "  "), "x", 1), (9, long + "z", "x", 1), (10, "x" * 5000, "x", 1),
            (11, "x" * 5001, "x", 1), (12, "a bc", "x", 1), (13, prose(2, 300), "x", 1), (13, prose(3, 300), "x", 1)]
    return rows


def expected_copies(rows: list[tuple]) -> list[tuple]:
    plain = [re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in rows]
    groups = defaultdict(list)
    for i, p in enumerate(plain):
        groups[p].append(i)
    out = []
    for i, p in enumerate(plain):
        best = min(groups[p], key=lambda j: (-len(rows[j][1] or ""), rows[j][0] is None, rows[j][0] or 0))
        out.append((rows[i][0], rows[best][0], len(groups[p]), hashlib.sha256(p.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("identify", [None, F.length], ids=["hashes", "identifiers_that_collide"])
def test_exact_duplicates_equal_brute_force(spark, odd_rows, identify):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    found = exact_duplicates(docs, **({"identify": lambda c: F.length(c).cast("long")} if identify else {})).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=str) == expected_copies(odd_rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_one_row_of_each_text_stays_with_its_columns(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    rows = [tuple(r) for r in kept.collect()]
    assert len(rows) == len({re.sub(r"\s", "", (r[1] or "").replace(" ", "#")) for r in odd_rows})
    assert set(rows) <= set(odd_rows)


def test_chunks_join_to_the_text_and_are_bounded(spark):
    texts = [prose(1, 4000).replace(" ", ""), "x" * 5000, "", "é." * 3000]
    for text, parts in spark.createDataFrame([(t,) for t in texts], "t string").select("t", chunks(F.col("t"))).collect():
        assert "".join(parts) == text
        assert all(len(p) <= LARGEST for p in parts)


def plain_simhash(text: str | None) -> int:
    """The fingerprint bit by bit, as its definition reads."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints: list[int], reach: int) -> list[int]:
    """For each fingerprint the first that it is connected with, by comparing all."""
    first = list(range(len(prints)))
    changed = True
    near = [[j for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= reach] for i in range(len(prints))]
    while changed:
        changed = False
        for i, others in enumerate(near):
            least = min(first[j] for j in others)
            if least < first[i]:
                first[i], changed = least, True
    return first


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "one two THREE", "A B c d", "É A b c d e É", prose(5, 2000), "a b " * 90])
def test_fingerprint_follows_its_definition(text):
    assert simhash(text) == plain_simhash(text)


def clustered(seed: int, n: int) -> np.ndarray:
    """Fingerprints of which many differ in few bits, some along chains."""
    luck = random.Random(seed)
    prints = [luck.getrandbits(64) for _ in range(n // 3)]
    while len(prints) < n:
        base = luck.choice(prints[-40:])
        for bit in luck.sample(range(64), luck.randint(1, 6)):
            base ^= 1 << bit
        prints.append(base)
    return np.array(sorted(set(prints)), np.uint64)


@pytest.mark.parametrize("seed", range(4))
def test_tree_search_links_all_near_fingerprints(seed):
    prints = clustered(seed, 900)
    assert link_near(prints, len(prints)).tolist() == grouped([int(p) for p in prints], 4)


def test_a_dense_ball_of_fingerprints_is_one_group():
    prints = np.array([0] + [1 << a | 1 << b for a in range(64) for b in range(a)], np.uint64)
    assert set(link_near(prints, len(prints)).tolist()) == {0}


@pytest.mark.parametrize("count", [100, 10 ** 7, 10 ** 10, 10 ** 13])
def test_every_near_pair_meets_in_a_group_of_bounded_size(count):
    masks, luck = block_masks(count, 4), random.Random(count)
    for _ in range(300):
        apart = sum(1 << b for b in luck.sample(range(64), 4))
        assert any(apart & m == 0 for m in masks)
    # Random fingerprints spread evenly over the values of a mask, whatever their number.
    assert all(count / 2 ** m.bit_count() < 2500 for m in masks) and len(masks) <= 130


def test_groups_are_linked_as_brute_force_does():
    prints = clustered(9, 1500)
    groups = np.sort(np.random.default_rng(2).choice([1, 2, 2, 2, 2, 5, 7, *range(10, 90)], len(prints)))
    found = link_groups(prints, groups)
    for group in set(groups.tolist()):
        own = np.flatnonzero(groups == group)
        assert (found[own] - own[0]).tolist() == grouped([int(p) for p in prints[own]], 4)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 200), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}, 201: 200}


def test_near_duplicates_equal_brute_force(spark, odd_rows):
    base = prose(11, 400)
    near = [(100 + i, base.replace(" ", "\n", i) + " end" * (i % 3), "x", 1) for i in range(12)]
    rows = odd_rows + near + [(200 + i, prose(20 + i, 60), None, i) for i in range(60)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [plain_simhash(r[1]) for r in rows]
    first = grouped(prints, 4)
    least = {f: min((r[0] for r, g in zip(rows, first) if g == f and r[0] is not None), default=None) for f in first}
    expected = [(r[0], f"{p:016x}", least[f]) for r, p, f in zip(rows, prints, first)]
    assert sorted([(r.doc_id, r.fingerprint, r.component_id) for r in found], key=str) == sorted(expected, key=str)
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(kept) == len(set(first))
    assert {r.doc_id for r in kept} == set(least.values())


def test_a_passage_within_one_long_sentence_goes(spark):
    def words(letter: str, n: int) -> str:
        return " ".join(f"{letter}{i}" for i in range(n))

    # The passage starts at another place of its sentence in each text.
    clauses = [words(letter, 13) + ", " for letter in "pqrst"]
    rows = [(1, words("a", 3) + " " + "".join(clauses) + words("b", 20)), (2, words("c", 8) + " " + "".join(clauses[:4]) + words("d", 20))]
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1]
    assert found[2].text == words("c", 8) + " " + clauses[0] + words("d", 20) and found[2].repeats_of == [1]


def test_repeated_passages_go_but_for_the_first(spark):
    passage, other = "This made up passage, of some length. " * 1 + prose(31, 60) + ". ", prose(32, 55) + ". "
    rows = [(5, prose(41, 80) + ".\n" + passage + prose(42, 50)), (2, prose(43, 70) + ". " + passage + prose(44, 9)),
            (9, prose(45, 40) + ".\n" + other + passage + other), (7, prose(46, 200)), (8, None), (None, ""),
            (None, passage), (11, "short. text."), (12, "short. text.")]
    found = {(r.doc_id, r.n_sentences): r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    by_id = {k[0]: r for k, r in found.items() if k[0] is not None}
    plain = dict(rows)
    assert by_id[2].text == plain[2] and by_id[7].text == plain[7] and by_id[8].text is None
    assert by_id[11].text == by_id[12].text == "short. text."
    assert by_id[5].repeats_of == [2] and by_id[9].repeats_of == [2, 9]
    body = " ".join(passage.split()[8:55])
    assert body in " ".join(by_id[2].text.split())
    for i in (5, 9):
        assert body not in " ".join(by_id[i].text.split()) and by_id[i].text.startswith(plain[i][:100])
    assert " ".join(by_id[9].text.split()).count(" ".join(other.split()[:40])) == 1


@pytest.mark.parametrize("blank", [" ", ""], ids=["words_without_marks", "characters_without_blanks"])
def test_repeated_passages_go_without_marks_or_blanks(spark, blank):
    luck = random.Random(5)

    def made_up(n: int) -> str:
        # Random words or Chinese characters, which say nothing.
        return blank.join("".join(luck.choices("abcdefgh", k=6)) if blank else chr(luck.randint(0x4E00, 0x9FFF)) for _ in range(n))

    passage = made_up(400)
    rows = [(i, blank.join([made_up(50 + 7 * i), passage, made_up(60)])) for i in range(1, 5)]
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1]
    for i, text in rows[1:]:
        left = len(found[i].text.split()) if blank else len(found[i].text)
        assert found[i].repeats_of == [1] and 110 + 7 * i <= left <= 110 + 7 * i + 2 * 16
        assert found[i].text.startswith(text[:50]) and found[i].text.endswith(text[-50:])


@pytest.mark.parametrize("text", ["", "a", " \n ", "A b. C d!\nE", prose(3, 500), "x " * 100, "\n\n a.b c.  d",
                                  "日本語。中文 テスト、a b。", "ที่นี่ " * 9, "ِ ،x؟ y"])
def test_sentences_join_to_the_text(text):
    parts = sentences(text)
    assert "".join(parts) == text
    assert all(len(p.split()) <= 16 for p in parts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for found in (exact_duplicates(docs), near_duplicates(docs), remove_repeats(docs), drop_exact_duplicates(docs),
                  drop_near_duplicates(docs)):
        assert found.count() == 0
