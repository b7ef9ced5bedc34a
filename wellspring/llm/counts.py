"""Token counts by a finite-state transducer compiled from a tokenizer's merges.

The transducer reads the bytes of a word. Its state holds every place at which
a token may still be open: the node of the token trie reached from there, the
token that ends there, and how many tokens lie between. A transition carries the change in
the number of tokens, so a word's count is a sum over its bytes and no token is ever built. States
are made when a text first reaches them.

Texts are counted in chunks. What a chunk does to an unfinished word from its
left is a small map: the text up to its first certain cut, the count between
its cuts, and the text after its last one. Maps of neighbours combine into
maps of the same form, so the chunks of a very long text spread over tasks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from wellspring.llm.batches import bounded, with_column, with_field
from wellspring.llm.bpe import SPLIT_PATTERN, ship_file
from wellspring.session import ship_package

# Characters of a text that one row carries, and words and states that a worker remembers.
CHUNK_CHARS = 1 << 18
REMEMBERED_WORDS = 700_000
REMEMBERED_STATES = 150_000

# The split pattern never joins a character to white space that follows it.
FIRST_CUT = regex.compile(r"(?<=\S)(?=\s)")
LAST_CUT = regex.compile(r"(?r)(?<=\S)(?=\s)")

# Text before the first certain cut, tokens between the cuts (null without a cut), text after the last.
ChunkMap = tuple[str, int | None, str]


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabulary files write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Transducer:
    """Counts the tokens of words; its transitions are compiled on demand."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters = byte_characters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.trie: list[dict[int, int]] = [{}]
        self.token_at: dict[int, bytes] = {}
        specials = {token["content"] for token in described["added_tokens"]}
        for token in described["model"]["vocab"]:
            if token not in specials:
                self.add(as_bytes(token))
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, int] = {}
        self.forget()

    def add(self, token: bytes) -> None:
        node = 0
        for byte in token:
            if byte not in self.trie[node]:
                self.trie[node][byte] = len(self.trie)
                self.trie.append({})
            node = self.trie[node][byte]
        self.token_at[node] = token

    def forget(self) -> None:
        """Keep the start state only: one token may open, none ends before it."""
        start = ((0, b"", 0),)
        self.states = [start]
        self.number = {start: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.fits: dict[tuple[bytes, bytes], bool] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """Tokens of a short run of bytes, merged pair by pair in rank order."""
        parts = [bytes([b]) for b in data]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` stays whole behind the token ``before`` (or at a word's start)."""
        key = (before, token)
        if key not in self.fits:
            self.fits[key] = self.merged(before + token) == [t for t in key if t]
        return self.fits[key]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from a state by a byte: the next state and the change in tokens."""
        moved = [(node, before, tokens) for at, before, tokens in self.states[state]
                 if (node := self.trie[at].get(byte)) is not None]
        last, change = next((self.token_at[node], tokens + 1) for node, before, tokens in moved
                            if node in self.token_at and self.follows(before, self.token_at[node]))
        target = (*((node, before, tokens - change) for node, before, tokens in moved if self.trie[node]),
                  (0, last, 0))
        if target not in self.number:
            self.number[target] = len(self.states)
            self.states.append(target)
        step = self.steps[state << 8 | byte] = self.number[target], change
        return step

    def count_word(self, word: str) -> int:
        state = count = 0
        for byte in word.encode():
            state, change = self.steps.get(state << 8 | byte) or self.compile(state, byte)
            count += change
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string counts as one and parts the text."""
        if self.specials.search(text):
            parts = self.specials.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        words, known = self.split(text), self.words
        for word in words:
            if word not in known:
                known[word] = self.count_word(word)
        total = sum(map(known.__getitem__, words))
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if len(self.states) > REMEMBERED_STATES:
            self.forget()
        return total

    def chunk_map(self, text: str) -> ChunkMap:
        """What a chunk does to the text around it."""
        first, last = FIRST_CUT.search(text), LAST_CUT.search(text)
        if first is None:
            return text, None, ""
        return text[:first.start()], self.count(text[first.start():last.start()]), text[last.start():]

    def combine(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbours; the grouping of several doesn't matter."""
        (a, inner, b), (c, more, d) = left, right
        if inner is None:
            return a + c, more, d
        if more is None:
            return a, inner, b + c
        return a, inner + self.count(b + c) + more, d

    def count_chunks(self, text: str) -> int:
        """Tokens of a text of any length, from the maps of its chunks."""
        maps = [self.chunk_map(text[at:at + CHUNK_CHARS]) for at in range(0, len(text), CHUNK_CHARS)] or [("", None, "")]
        while len(maps) > 1:
            maps = [self.combine(*maps[at:at + 2]) if at + 1 < len(maps) else maps[at] for at in range(0, len(maps), 2)]
        (head, inner, tail), = maps
        return self.count(head) + (inner or 0) + self.count(tail)


@lru_cache(maxsize=2)
def transducer(name: str) -> Transducer:
    """This worker's transducer for a tokenizer file that the session has shipped."""
    return Transducer(SparkFiles.get(name))


def count_tokens(df: DataFrame, tokenizer_path: str, text: str = "text", counted: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of a text column.

    The number is that of the tokenizer file's own encoding without added
    special tokens; a null or empty text has none. A column that already has
    the name ``counted`` is replaced; other columns and repeated rows stay.
    """
    ship_package(df.sparkSession)
    name = ship_file(df.sparkSession, tokenizer_path)

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text):
            counts = [transducer(name).count_chunks(value or "") for value in batch.column(text).to_pylist()]
            yield with_column(batch, counted, pa.array(counts, pa.int64()))

    return df.mapInArrow(totals, with_field(df, StructField(counted, LongType())))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                 limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context holds."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents, path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
