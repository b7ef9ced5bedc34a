"""Document fingerprints that follow edit distance: order MinHash in column expressions.

A text is a row of short pieces of words. Every pair of neighbouring pieces is a
k-mer, numbered by how often it has come before, so that repeats count. The
k-mers of the smallest hashes are put back into text order, and each is
hashed together with the one before it. In long runs without white space a piece starts at
every character, so that an insertion changes only what is near it. Texts of equal parts in equal order share these
hashes; a moved part keeps its k-mers but loses its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.llm.columns import let

# Group 1 is a piece. The next one starts at the next character while more than 32 of a run are
# left, else behind this one: the last pieces of a long run are counted from its end.
PIECES = r"(?=(S{1,6}))(?:S(?=S{32})|S{1,6})".replace("S", r"[^\x20\x09-\x0D]")

# K-mers kept of a text. Hash and position share a long: the position has the low bits.
KEPT = 64
POSITION_BITS = 24
POSITION = (1 << POSITION_BITS) - 1
HASH_ONLY = (1 << (64 - POSITION_BITS)) - 1


def kmers(text: Column) -> Column:
    """Hashes of neighbouring pieces, each with its position; the last piece stands alone."""
    return let(F.regexp_extract_all(text, F.lit(PIECES), F.lit(1)), lambda pieces: F.transform(
        pieces, lambda piece, at: F.xxhash64(piece, F.get(pieces, at + 1)).bitwiseAND(~POSITION).bitwiseOR(at.cast("long"))))


def numbered(found: Column) -> Column:
    """The k-mers hashed anew with the number of equal ones before them.

    Sorted, equal k-mers stand together in text order, so the number of those before is the
    distance to the first; it is found by halving steps.
    """
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(POSITION_BITS))))

    def hashed(ordered: Column) -> Column:
        def one(kmer: Column, at: Column) -> Column:
            own = F.shiftright(kmer, POSITION_BITS)
            same = lambda back: F.when(at >= back, F.shiftright(F.get(ordered, at - back), POSITION_BITS) == own).otherwise(False)
            before = F.when(same(F.lit(1)), F.aggregate(
                steps, F.lit(0), lambda far, step: F.when(same(far + step), far + step).otherwise(far))).otherwise(0)
            return F.xxhash64(own, before).bitwiseAND(~POSITION).bitwiseOR(kmer.bitwiseAND(POSITION))
        return F.transform(ordered, one)

    return let(F.sort_array(found), hashed)


def fingerprint(text: Column, kept: int = KEPT) -> Column:
    """The ordered hashes of a text as an array of at most ``kept`` numbers; empty for a null or blank text."""
    smallest = F.slice(F.sort_array(numbered(kmers(F.coalesce(text, F.lit(""))))), 1, kept)
    in_order = F.sort_array(F.transform(smallest, lambda kmer: F.shiftleft(kmer, 64 - POSITION_BITS).bitwiseOR(
        F.shiftrightunsigned(kmer, POSITION_BITS))))
    return let(in_order, lambda chosen: F.transform(chosen, lambda kmer, at: F.shiftright(F.xxhash64(
        kmer.bitwiseAND(HASH_ONLY), F.when(at > 0, F.get(chosen, at - 1).bitwiseAND(HASH_ONLY))), 32).cast("int")))


def likeness(one: Column, other: Column) -> Column:
    """Share of hashes that two fingerprints have in common, from 0 to 1; two empty ones are alike."""
    most = F.greatest(F.size(F.array_distinct(one)), F.size(F.array_distinct(other)))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / most)


def as_text(hashes: Column) -> Column:
    """A fingerprint in hexadecimal digits, eight a hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def beside_next(documents: DataFrame, ranges: int | None = None) -> tuple[DataFrame, Window]:
    """Documents dealt by ranges of ids, and the window in which each sees its successor.

    The successor has the next smaller doc_id; that of the smallest is the largest. A
    range also gets the first document of the range below it, marked as ``guest``. There are
    four ranges for a shuffle partition; only their bounds pass through the driver.
    """
    ranges = ranges or 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = F.coalesce("doc_id", F.lit(-(1 << 63)))
    cuts = documents.agg(F.percentile_approx("doc_id", [n / ranges for n in range(1, ranges)], 10 * ranges)).first()[0]
    bounds = F.array(*map(F.lit, sorted(set(cuts or [0]))))
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(ranges.bit_length()))))
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < rank, at + step).otherwise(at))
    dealt = documents.withColumns({"rank": rank, "range": below})

    order = Window.orderBy("range")
    host = F.coalesce(F.lead("range").over(order), F.min("range").over(order))
    hosts = dealt.groupBy("range").agg(F.max("rank").alias("rank")).select("rank", host.alias("host"))
    places = F.array(F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("host").alias("range"), F.lit(True).alias("guest")))
    placed = (dealt.join(F.broadcast(hosts), "rank", "left").withColumn("place", F.explode(places))
              .filter("place.range IS NOT NULL").select(*documents.columns, "rank", "place.range", "place.guest"))
    return placed, Window.partitionBy("range").orderBy("guest", F.desc("rank"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare it with the copy and with its successor.

    The copy's last third is replaced by as much of the successor's beginning.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed, order = beside_next(documents)
    third = F.floor(F.length("text") / 3).cast("int")
    beside = placed.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit("")))
    edited = beside.select("range", "guest", "rank", "doc_id", "text", F.length("text").cast("long").alias("n_chars"), F.concat(
        F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third)).alias("edited"))
    hashed = edited.select("range", "guest", "rank", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                           fingerprint(F.col("text")).alias("own"),
                           F.when(~F.col("guest"), fingerprint(F.col("edited"))).alias("changed"))
    return hashed.withColumn("following", F.lead("own").over(order)).filter("NOT guest").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
