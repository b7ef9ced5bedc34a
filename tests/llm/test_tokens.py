"""Token ids and token counts against the libraries that own the vocabulary formats."""

import hashlib
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from wellspring.llm import bpe, counts

# Made up for the test: empty, white space of all kinds, contractions, long runs, no spaces, special strings.
TEXTS = [None, "", " ", "a", "it's we'll 'LL 's's", "  two  spaces \n\n\tx ", "\x1c \x85 \xa0​　a", "=" * 700,
         "a" * 5000, "中文字没有空格" * 30, "naïve café ß 😀👍🏽", "a <|endoftext|>  b<|endoftext|>", "12345 67,89.0",
         "".join(random.Random(1).choice("abcdeinst '\n") for _ in range(4000))]


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "clash", -1) for n, text in enumerate([*TEXTS, TEXTS[4]])]
    return spark.createDataFrame(rows, "doc_id long, text string, decoded string, n_tokens int").repartition(3)


def test_encode_equals_the_library_and_decodes_to_the_text(docs, library, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_round_trip_query(spark, library, tokenizer_dir, tmp_path):
    spark.createDataFrame([(1, "it's so"), (2, None)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in bpe.token_round_trip(spark, str(tmp_path), tokenizer_dir).collect()}
    ids = library.encode_ordinary("it's so")
    assert rows[1].n_tokens == len(ids)
    assert rows[1].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(b"it's so").hexdigest()
    assert rows[2].n_tokens == 0 and rows[2].ids_sha256 == rows[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_counts_equal_the_library(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = counts.count_tokens(docs, path).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 50])
def test_chunks_of_any_size_give_the_same_count(size, tokenizer_dir, monkeypatch):
    machine = counts.Transducer(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    monkeypatch.setattr(counts, "CHUNK_CHARS", size)
    for text in TEXTS[1:-5] + TEXTS[-3:]:
        assert machine.count_chunks(text) == machine.count(text)


def test_no_documents(spark, tokenizer_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(empty, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")).count() == 0
    assert counts.count_tokens(empty, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0
