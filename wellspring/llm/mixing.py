"""Mix sources to target weights by weighted sampling without replacement.

Each document gets an exponential key, divided by its quality weight; the
smallest keys of a source are a weighted sample of it. A source first gives all
its documents as often as its target allows, then the documents of smallest
keys until their words reach the rest of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.session import cut_lineage

# Weights of the sources in code point order, repeating; all words taken as a
# share of all words there are; and the most often a source may be used.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_USES = 2.0

# Parts in which the rows of a source meet its plan.
SLOTS = 64

SYMBOLS = "#$%&*|!<>{}[]=_~^@+\\"


def word_count(text: Column) -> Column:
    """Words of a text parted by white space; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Weight of a text from 0.05 to 1: the more symbols among its characters, the less."""
    symbols = 1 - F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.05), 1 / (1 + 20 * symbols)), F.lit(0.05))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """Exponential key with the weight as its rate, the same in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def source_targets(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = SHARE,
                   most_uses: float = MOST_USES) -> DataFrame:
    """Words to take from each source, from rows of ``source`` and ``source_size``.

    Targets follow the weights. A source that can't fill its target within
    ``most_uses`` stops there, and the others share the excess by weight. Sources
    are put in order of how early they stop; those that do come first.
    """
    numbered = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), numbered % len(weights) + 1)
    full = sources.select("source", "source_size", weight.alias("weight"),
                          (F.col("source_size") * most_uses).alias("most"))
    early = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = early.rowsBetween(Window.unboundedPreceding, -1), early.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    leveled = full.withColumn("level", left / F.sum("weight").over(after))
    stops = F.col("most") <= F.col("level") * F.col("weight")
    level = F.min(F.when(~stops, F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"]
    return leveled.select("source", "source_size", F.when(stops, F.col("most"))
                          .otherwise(level * F.col("weight")).alias("target"))


def source_plan(documents: DataFrame, **targets: object) -> DataFrame:
    """How often each source is used whole, and the last key of its sample.

    ``documents`` has source, size and key. Rows are dealt by ranges of source and key,
    so that one source spreads over many tasks; only the range in which
    a source's sample ends is summed row by row.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut_lineage(documents.select("source", "size", "key").repartitionByRange(partitions, "source", "key")
                        .withColumn("part", F.spark_partition_id()))
    parts = dealt.groupBy("source", "part").agg(F.sum("size").alias("part_size"), F.max("key").alias("part_key"))
    goals = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), **targets)
    uses = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = goals.withColumn("uses", uses).withColumn("rest", F.col("target") - F.col("uses") * F.col("source_size"))

    within = Window.partitionBy("source").orderBy("part")
    last_parts = (parts.withColumns({
        "before": F.sum("part_size").over(within) - F.col("part_size"), "key_before": F.lag("part_key").over(within)})
        .withColumnRenamed("source", "of").join(goals, F.col("of").eqNullSafe(F.col("source")))
        .filter("before <= rest AND rest < before + part_size")
        .select("of", F.col("part").alias("of_part"), "before", "key_before", "rest"))
    rows = dealt.join(last_parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source", "part").orderBy("key"))
    ends = (rows.withColumn("nearer", reached - F.col("size") / 2 <= F.col("rest"))
            .groupBy("of").agg(F.coalesce(F.max(F.when(F.col("nearer"), F.col("key"))),
                                          F.first("key_before")).alias("last_key")))
    return (goals.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("source").alias("of_source"), "source_size", "target", "uses", "last_key"))


def with_uses(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to rows with source and key how often the mix uses them, and their source's plan.

    Rows of a source are dealt over slots, each with a copy of the plan, so that
    a source of many rows isn't one task's work.
    """
    sampled = F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False)).cast("int")
    slotted = documents.withColumn("slot", F.pmod(F.xxhash64("key"), F.lit(SLOTS)).cast("int"))
    copies = plan.withColumn("of_slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    return (slotted.join(copies, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slot") == F.col("of_slot")))
            .withColumn("used", F.col("uses") + sampled))


def sized(documents: DataFrame, seed: int) -> DataFrame:
    """Add size and key to documents with doc_id and text."""
    return documents.withColumns({"size": word_count(F.col("text")),
                                  "key": sampling_key(F.col("doc_id"), quality_weight(F.col("text")), seed)})


def mix_documents(documents: DataFrame, seed: int = 7, **targets: object) -> DataFrame:
    """The mix itself: each document as many times as it is used, with its own columns.

    Whole documents are taken, so a source's words end within half a document
    of its target. A null source is a source of its own; null and empty texts
    have no words; repeated rows share a key and are used alike.
    """
    columns = [F.col(f"document.{name}") for name in documents.columns]
    keyed = sized(documents.select("doc_id", "source", "text", F.struct("*").alias("document")), seed)
    used = with_uses(keyed.select("document", "source", "key"), source_plan(keyed, **targets))
    return used.filter("used > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("used")))).select(*columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = cut_lineage(sized(documents, seed=7).select("doc_id", "source", "size", "key"))
    return with_uses(sizes, source_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("used") * F.col("size")).alias("taken"), "source", "used")
