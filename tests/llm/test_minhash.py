"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from wellspring.llm import graphs, minhash


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return group


@pytest.fixture(scope="module")
def rows():
    made = random.Random(4)  # made-up words; chains of small edits, copies, one large group
    bases = [[f"w{made.randint(0, 400)}" for _ in range(made.randint(40, 120))] for _ in range(12)]
    rows = []
    for n in range(420):
        words = list(bases[0] if n % 3 == 0 else made.choice(bases))
        for _ in range(made.choice([0, 1, 1, 2, 3, 5])):
            words[made.randrange(len(words))] = f"x{made.randint(0, 3000)}"
        rows.append((n * 3 % 1000 + 7, "  ".join(words).title() if n % 5 else " ".join(words)))
    return rows + [(2000, ""), (2001, None), (2002, " \n"), (2003, "one"), (2004, "ONE"), (2005, "one two"), (2006, "É one"),
                   (2007, "é one"), (2008, "one two three"), (2009, "one two three")]


@pytest.mark.parametrize("block", [2000, 37])
def test_same_groups_as_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", block)
    sets = {doc: shingles(text) for doc, text in rows}
    near = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    want = smallest_reachable(sorted(sets), near)
    documents = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, digest string, component int")
    found = minhash.near_duplicates(documents.repartition(5)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        d: (len(s), want[d], want[d] == d) for d, s in sets.items()}
    if block == 2000:
        kept = minhash.drop_near_duplicates(documents)
        assert kept.columns == documents.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d in want if want[d] == d)


def test_rows_without_id_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = minhash.near_duplicates(spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (1, "a b c d")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (1, 1, True), (1, 1, True)]
    assert minhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_components_of_long_chains(spark):
    made = random.Random(6)
    names = made.sample(range(10_000), 300)
    links = list(zip(names[:200], names[1:200])) + list(zip(names[200:], names[201:])) + [(5, 5)]
    found = {r.node: r.component for r in graphs.components(spark.createDataFrame(links, "a long, b long")).collect()}
    for part in (names[:200], names[200:]):
        assert {found.get(n, n) for n in part} == {min(part)}
