"""Byte-level BPE: whole texts to token ids, and token ids back to bytes.

The rank file of a vocabulary becomes a merge table. Inside each task a
recursive DuckDB query joins the token-position rows of words with that table
and contracts, in every word, the leftmost pair of minimum rank, until no
word has a pair left. Each worker keeps the words it has met, so that a word is
contracted once and not at every occurrence. Decoding joins ids with the vocabulary
and puts the pieces of each text together by an ordered aggregation.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from wellspring.llm.batches import bounded, with_column, with_field
from wellspring.session import ship_package

# The split pattern published with the vocabulary: a merge never crosses its matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words remembered per worker, words contracted by one query, and the length from
# which a word contracts all its equal pairs in one step; tokens decoded by one query.
REMEMBERED_WORDS = 400_000
WORDS_PER_QUERY = 20_000
LONG_WORD = 24
TOKENS_PER_QUERY = 500_000

# `best` packs the lowest merge result of a word and the leftmost position that gives it.
CONTRACT_SQL = """
WITH RECURSIVE step AS (
  SELECT word, ids, true AS open FROM words
  UNION ALL
  SELECT s.word,
         CASE WHEN best IS NULL THEN ids
              ELSE ids[:(best & 4294967295) - 1] || [(best >> 32)::INT] || ids[(best & 4294967295) + 2:] END,
         best IS NOT NULL
  FROM step s LEFT JOIN (
    SELECT word, min((merged::BIGINT << 32) + pos) AS best
    FROM (SELECT word, (unnest(ids[:-2])::BIGINT << 32) + unnest(ids[2:]) AS pair, generate_subscripts(ids[2:], 1) AS pos
          FROM step WHERE open)
    JOIN merges USING (pair)
    GROUP BY word) USING (word)
  WHERE open
)
SELECT ids FROM step WHERE NOT open ORDER BY word
"""

# The same result in fewer steps for long words: every pair of minimum rank, of
# overlapping ones each second, where the merged token has no merge of lower rank.
CONTRACT_LONG_SQL = """
WITH RECURSIVE step AS (
  SELECT word, generate_subscripts(ids, 1) AS pos, unnest(ids) AS id, false AS done FROM words
  UNION ALL
  SELECT word, pos, CASE WHEN taken THEN merged ELSE id END, best IS NULL
  FROM (
    SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY pos) AS eaten
    FROM (
      SELECT *, hit AND (place - coalesce(max(CASE WHEN NOT hit THEN place END)
                                            OVER (PARTITION BY word ORDER BY pos), 0)) % 2 = 1 AS taken
      FROM (
        SELECT *, coalesce(merged = best >> 32 AND (everywhere OR pos = best & 4294967295), false) AS hit
        FROM (
          SELECT s.*, merged, everywhere, min((merged::BIGINT << 32) + pos) OVER (PARTITION BY word) AS best
          FROM (SELECT word, pos, id, (id::BIGINT << 32) + lead(id) OVER w AS pair, row_number() OVER w AS place
                FROM step WHERE NOT done WINDOW w AS (PARTITION BY word ORDER BY pos)) s
          LEFT JOIN merges m ON m.pair = s.pair))))
  WHERE NOT eaten
)
SELECT list(id ORDER BY pos) AS ids FROM step WHERE done GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT doc, unhex(array_to_string(list(piece ORDER BY pos), '')) AS bytes
FROM (SELECT doc, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM encoded)
JOIN vocabulary USING (id)
GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that makes a token, keyed by both ids.

    ``everywhere`` holds where the made token takes part in no merge of a lower
    rank, so that making all its occurrences at once changes nothing.
    """
    pairs = [(left, right, rank) for token, rank in ranks.items() for cut in range(1, len(token))
             if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None]
    left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
    lowest = np.full(max(ranks.values()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, left, merged)
    np.minimum.at(lowest, right, merged)
    return pa.table({"pair": (left << 32) + right, "merged": merged.astype(np.int32),
                     "everywhere": lowest[merged] > merged})


class Codec:
    """Encoder and decoder of one vocabulary, with the words it has met."""

    def __init__(self, path: str) -> None:
        ranks = read_ranks(path)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        merges = merge_table(ranks)
        vocabulary = pa.table({"id": pa.array(list(ranks.values()), pa.int32()), "piece": [t.hex() for t in ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")

    def contract(self, words: list[str], query: str) -> None:
        """Add the ids of new words to those remembered."""
        data = [w.encode() for w in words]
        ends = pa.array(np.cumsum([0, *map(len, data)]), pa.int32())
        ids = pa.ListArray.from_arrays(ends, pa.array(self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]))
        self.db.register("words", pa.table({"word": np.arange(len(data)), "ids": ids}))
        ids = self.db.sql(query).to_arrow_table()["ids"].combine_chunks()
        flat, ends = ids.values.to_numpy().tobytes(), (ids.offsets.to_numpy() * 4).tolist()
        self.words.update(zip(words, (flat[a:b] for a, b in zip(ends, ends[1:]))))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text; none for a null or empty text."""
        split = [self.split(text or "") for text in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        new = {word for words in split for word in words if word not in self.words}
        short = [w for w in new if len(w) < LONG_WORD]
        for start in range(0, len(short), WORDS_PER_QUERY):
            self.contract(short[start:start + WORDS_PER_QUERY], CONTRACT_SQL)
        if long := [w for w in new if len(w) >= LONG_WORD]:
            self.contract(long, CONTRACT_LONG_SQL)
        ids = [b"".join(map(self.words.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Bytes of each list of ids; empty for a null or empty list."""
        self.db.register("encoded", pa.table({"doc": np.arange(len(ids)), "ids": ids}))
        out = self.db.sql(DECODE_SQL).to_arrow_table()
        found = [b""] * len(ids)
        for doc, value in zip(out["doc"].to_pylist(), out["bytes"].to_pylist()):
            found[doc] = value
        return pa.array(found, pa.binary())


@lru_cache(maxsize=2)
def codec(name: str) -> Codec:
    """This worker's codec of a vocabulary file that the session has shipped."""
    return Codec(SparkFiles.get(name))


def ship_file(spark: SparkSession, path: str) -> str:
    """Give every executor a copy of a file; the name it has there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encoded(batches: Iterable[pa.RecordBatch], name: str, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, text):
        yield with_column(batch, ids, codec(name).encode(batch.column(text).to_pylist()))


def restored(batches: Iterable[pa.RecordBatch], name: str, ids: str, decoded: str) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, ids, TOKENS_PER_QUERY):
        yield with_column(batch, decoded, codec(name).decode(batch.column(ids)))


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column as an array of integers.

    A null or empty text has an empty array. Special tokens are not used: their
    strings are ordinary text. A column that already has the name ``ids`` is
    replaced; other columns and repeated rows stay as they are.
    """
    ship_package(df.sparkSession)
    name = ship_file(df.sparkSession, ranks_path)
    return df.mapInArrow(lambda batches: encoded(batches, name, text, ids),
                         with_field(df, StructField(ids, ArrayType(IntegerType()))))


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that a column of token ids stands for.

    A null or empty array gives no bytes. Ids outside the vocabulary add
    nothing. A column that already has the name ``decoded`` is replaced.
    """
    ship_package(df.sparkSession)
    name = ship_file(df.sparkSession, ranks_path)
    return df.mapInArrow(lambda batches: restored(batches, name, ids, decoded),
                         with_field(df, StructField(decoded, BinaryType())))


def round_trip(df: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the column ``text`` by ``token_ids`` and ``decoded``: both steps in one worker, with one vocabulary in memory."""
    ship_package(df.sparkSession)
    name = ship_file(df.sparkSession, ranks_path)

    def both(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = (batch.drop_columns("text") for batch in encoded(batches, name, "text", "token_ids"))
        return restored(ids, name, "token_ids", "decoded")

    kept = df.drop("text", "token_ids", "decoded").schema
    return df.mapInArrow(both, StructType([*kept, StructField("token_ids", ArrayType(IntegerType())),
                                           StructField("decoded", BinaryType())]))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(documents, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
