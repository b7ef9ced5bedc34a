"""From raw documents to a tokenised training mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
the last one adds their token ids. ``run`` writes every stage's result as Parquet to
the session's shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from wellspring.llm import bpe, minhash, mixing, quality, repeats
from wellspring.session import checkpoint_dir

LEAST_QUALITY = 0.3
SHINGLE_WORDS = 5
LEAST_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(model.score(docs["text"]) >= LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return minhash.drop_near_duplicates(docs, SHINGLE_WORDS, LEAST_PERCENT)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the shares that their sources are to have, some more than once."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the ids of their tokens."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("tokenisation", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
