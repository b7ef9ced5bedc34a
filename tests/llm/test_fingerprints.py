"""Order-sensitive fingerprints: exact edited texts, and likeness that follows edits."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wellspring.llm import fingerprints


def likenesses(spark, pairs):
    rows = spark.createDataFrame([(n, *p) for n, p in enumerate(pairs)], "n int, a string, b string")
    like = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    return [r[1] for r in sorted(rows.select("n", like).collect())]


def test_likeness_follows_edits_and_order(spark):
    made = random.Random(1)
    words = [f"w{made.randint(0, 10**6)}" for _ in range(2000)]
    text = " ".join(words)
    few = " ".join(words[:1000] + ["new"] + words[1001:])
    half = " ".join(words[:1000] + [f"x{n}" for n in range(1000)])
    shuffled = [words[at:at + 3] for at in range(0, 2000, 3)]
    made.shuffle(shuffled)
    moved = " ".join(w for part in shuffled for w in part)
    same, edited, part, reordered, other = likenesses(
        spark, [(text, text), (text, few), (text, half), (text, moved), (text, " ".join(f"y{n}" for n in range(2000)))])
    assert same == 1 and edited > 0.9 and 0.3 < part < 0.7 and reordered < 0.15 and other == 0


def test_insertions_into_text_without_spaces(spark):
    made = random.Random(2)
    text = "".join(chr(made.randint(0x4E00, 0x9FA5)) for _ in range(3000))  # made-up characters
    at_start, inside, other = likenesses(spark, [(text, "新" + text), (text, text[:1500] + "新" + text[1500:]), (text, text[::-1])])
    assert at_start > 0.9 and inside > 0.9 and other == 0


def test_repeats_count(spark):
    assert likenesses(spark, [("a b " * 5, "a b " * 9), (None, ""), (" \n", None), ("", "a")]) == pytest.approx(
        [10 / 18, 1, 1, 0], abs=0.15)


def test_every_repeat_gets_its_own_number(spark):
    texts = ["a " * 1000, "a b " * 300 + "c", "x", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    numbered = fingerprints.numbered(fingerprints.kmers(F.col("text")))
    hashes = F.array_distinct(F.transform(numbered, lambda k: F.shiftright(k, fingerprints.POSITION_BITS)))
    assert [r[0] for r in rows.select(F.size(hashes)).collect()] == [len(t.split()) for t in texts]


@pytest.mark.parametrize("count", [1, 2, 60])
def test_edited_texts(spark, tmp_path, count):
    made = random.Random(count)
    rows = [(n * 7 - 50, made.choice([None, "", "é😀x", "some longer text " * made.randint(1, 9) + str(n)])) for n in range(count)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == count
    ordered = sorted(rows, reverse=True)
    prints = {}
    for at, (doc, text) in enumerate(ordered):
        text, following = text or "", ordered[(at + 1) % count][1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert found[doc].n_chars == len(text)
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[doc].near_edited <= 1 and (edited != text or found[doc].near_edited == 1)
        assert text != following or found[doc].near_next == 1
        assert prints.setdefault(text, found[doc].fingerprint) == found[doc].fingerprint


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert fingerprints.document_fingerprints(spark, str(tmp_path)).count() == 0
