"""Source mixing against a step-by-step filling of the targets."""

import random
from collections import defaultdict

import pytest

from wellspring.llm import mixing


def filled(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share all words by weight; whoever is above its limit stops there, and the excess is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if most * sizes[s] <= level * weight[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return target


@pytest.fixture(scope="module")
def rows():
    made = random.Random(3)  # word counts are made up; one source holds most rows
    rows = [(n, made.choice(["hot"] * 12 + ["a", "é", "z", None, "tiny"]), " ".join(["w"] * made.randint(0, 60)))
            for n in range(3000)]
    return [*rows, (5000, "empty", ""), (5001, "empty", None), (5002, "tiny", "### $$$ %%%"), (None, "a", "no id")]


def test_targets_and_words_taken(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    mix = mixing.source_mix(spark, str(tmp_path)).collect()
    assert len(mix) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    target = filled(sizes)
    for row in mix:
        taken[row.source] += row.taken
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(target[row.source])
        assert row.taken <= 2 * row["size"]
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 30.5  # half of the longest document
    again = {(r.doc_id, r.taken) for r in mixing.source_mix(spark, str(tmp_path)).collect()}
    assert again == {(r.doc_id, r.taken) for r in mix}


def test_mix_repeats_whole_documents_with_their_columns(spark, rows):
    documents = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                      "doc_id long, source string, text string, key string, used int")
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    words = defaultdict(int)
    for row in mixed.collect():
        words[row.source] += len((row.text or "").split())
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    assert all(abs(words[s] - t) <= 30.5 for s, t in filled(sizes).items())


def test_better_documents_are_preferred(spark):
    rows = [(n, "s", ("good words here " if n % 2 else "$$$ ### %%% ") * 3) for n in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    good = [r.doc_id % 2 for r in mixing.mix_documents(documents, share=0.3).collect()]
    assert sum(good) > 0.8 * len(good)


def test_no_documents(spark):
    assert mixing.mix_documents(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
