"""Repeated passages against a plain walk over all documents in order."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellspring.llm import repeats, runs

LONG = " ".join(f"word{n}" for n in range(55))  # made-up passages
PARTS = [" ".join(f"{p}{n}" for n in range(20)) for p in "abc"]


def expected(rows, least=50):
    seen, out = set(), {}
    for doc, text in sorted(set(r for r in rows if r[0] is not None and r[1] is not None)):
        kept, run = [], []

        def close():
            if sum(len(line.split()) for line in run) < least:
                kept.extend(run)
            run.clear()
        for line in text.split("\n"):
            key = " ".join(line.lower().split())
            if key and key in seen:
                run.append(line)
            elif key:
                seen.add(key)
                close()
                kept.append(line)
        close()
        out[doc] = " ".join(" ".join(kept).split())
    return out


def test_same_as_a_walk_in_order(spark):
    made = random.Random(5)
    lines = [LONG, *PARTS, "short line", "All rights reserved.", LONG.upper() + " ", "", "  "]
    rows = [(n, "\n".join(made.choice([*lines, f"own line {n} {m}"]) for m in range(made.randint(1, 12)))) for n in range(300)]
    rows += [(900, ""), (901, None), (None, LONG), (902, LONG), (902, LONG), (903, "x\n" + "\n".join(PARTS) + "\ny")]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, digest string").repartition(4)
    cleaned = repeats.remove_repeats(documents)
    assert cleaned.columns == documents.columns
    found = {r.doc_id: r.text for r in cleaned.collect()}
    want = expected(rows)
    texts = dict(rows)
    assert found[900] == "" and found[901] is None and found[None] == LONG and found[903] == "x\ny"
    for doc, text in want.items():
        if text or not texts[doc].strip():
            assert " ".join(found[doc].split()) == text
        else:
            assert doc not in found


def test_offsets_are_those_of_the_original(spark):
    rows = [(1, f"é\n{LONG}\nend"), (2, f"ñandú 😀\n\n{LONG}"), (3, "short\nshort")]
    span, = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert (span.doc_id, span.kept_in, span.words) == (2, 1, 55) and rows[1][1][span.start:span.end] == LONG


def test_passages_inside_lines(spark):
    made = random.Random(3)
    words = lambda n: [f"w{made.randint(0, 10**9)}" for _ in range(n)]
    held = {50: words(50), 49: words(49), 70: words(70)}  # made-up passages
    first = [" ".join([*words(9), *held[n], *words(9)]) for n in held]
    broken = [*held[70][:30], "\n", *held[70][30:]]
    rows = [(n, text) for n, text in enumerate(first)]
    # The start of a passage alone comes before all of it.
    rows += [(-1, " ".join([*words(40), *held[50][:30], *words(40)]))]
    rows += [(10, " ".join(["before it", *held[50], "after it"])), (11, " ".join(["before it", *held[49], "after it"])),
             (12, " ".join(["before it", *broken, "after it\nend"])), (13, "own line\nahead of " + " ".join(held[50]).upper() + "\nend")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in repeats.repeated_passages(documents).collect()}
    assert {n: (r.words, r.kept_in, r.lines) for n, r in found.items()} == {10: (50, 0, 1), 12: (70, 2, 2), 13: (50, 0, 1)}
    assert dict(rows)[10][found[10].start:found[10].end] == " ".join(held[50])
    cleaned = {r.doc_id: r.text for r in repeats.remove_repeats(documents).collect()}
    assert cleaned == dict(rows) | {10: "before it after it", 12: "before it after it\nend", 13: "own line\nahead of \nend"}


@pytest.mark.parametrize("most_places", [50_000, 3])
def test_every_repeated_run_is_found(spark, monkeypatch, most_places):
    monkeypatch.setattr(runs, "MOST_PLACES", most_places)
    made = random.Random(8)
    pool = [made.choice("abcdefgh") for _ in range(400)]
    rows = []
    for doc in range(60):
        parts = []
        for _ in range(made.randint(1, 4)):
            at = made.randrange(380)
            parts += [*pool[at:at + made.randint(5, 60)], f"own{made.random()}"]
        rows.append((doc, " ".join(parts)))
    rows.append((60, "same " * 70))
    # Made-up stretches of the same few words, alone and between others.
    for doc in range(61, 75):
        turns = made.choice(["is it ", "same ", "one two three "]) * made.randint(5, 90)
        rows.append((doc, " ".join([*pool[:made.randint(0, 30)], turns, *pool[doc:doc + made.randint(0, 30)], turns])))
    least, seen, want = 20, {}, {}
    for doc, text in rows:
        words = text.split()
        for at in range(len(words) - least + 1):
            kept = seen.setdefault(tuple(words[at:at + least]), (doc, at))
            if kept[0] != doc or at - kept[1] >= least:
                want.setdefault(doc, set()).update(range(at, at + least))
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_hash", F.xxhash64("text"))
    found = {}
    for run in runs.repeated_runs(documents.repartition(3), least).collect():
        found.setdefault(run.doc_id, set()).update(range(run.first, run.last))
    assert found == want


def test_a_stretch_of_the_same_words_is_one_place():
    at = np.array([3, 5, 7, 9, 20, 23, 26, 30])
    anchor = np.array([1, 1, 1, 1, 1, 2, 2, 2])
    around = np.array([[4, 4], [5, 5], [5, 5], [5, 5], [5, 5], [6, 6], [6, 6], [6, 6]])
    assert [list(v) for v in runs.stretches(at, anchor, around)] == [[0, 1, 4, 5, 7], [1, 2, 1, 3, 1], [3, 9, 20, 26, 30]]


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
