"""Main text of web pages, without what the pages of a host have in common.

The template of a host is deduced from its pages. Elements and whole text blocks, each in
its place among its ancestors, are tokens; tokens with the same number of occurrences in
every page form a class. A class is valid if its tokens keep their order and lie
side by side within the larger classes on every page that has them. Valid classes nest into
the template; what they don't fix are its slots, and the slots in the article of a page are its main text.

Occurrences are compared by a digest that is built up page by page, so the pages of a host never
meet in one task, whatever its size. Templates are no longer than a page.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.llm.batches import bounded
from wellspring.llm.markup import Block, Page
from wellspring.session import cut_lineage, ship_package

# Different pages of a host that must have a class, and tokens of a class.
LEAST_PAGES = 3
LEAST_TOKENS = 2

# Templates up to this size are sent to every executor.
BROADCAST_BYTES = 32 << 20

OUTLINE_SCHEMA = "host string, page long, tokens array<long>, counts array<int>"


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def outlines(pages: DataFrame) -> DataFrame:
    """Tokens of each page in order of their first occurrence, and how often each occurs."""
    ship_package(pages.sparkSession)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            rows = {"page": [], "tokens": [], "counts": []}
            for html in batch.column("html").to_pylist():
                counts = Counter(Page(html).tokens)
                digest = blake2b(html.encode("utf-8", "surrogatepass"), digest_size=8).digest()
                rows["page"].append(int.from_bytes(digest, "little", signed=True))
                rows["tokens"].append(list(counts))
                rows["counts"].append(list(counts.values()))
            yield pa.record_batch({
                "host": batch.column("host"), "page": pa.array(rows["page"], pa.int64()),
                "tokens": pa.array(rows["tokens"], pa.list_(pa.int64())),
                "counts": pa.array(rows["counts"], pa.list_(pa.int32()))})

    return pages.filter("html IS NOT NULL").select(host_of(F.col("url")).alias("host"), "html").mapInArrow(read, OUTLINE_SCHEMA)


def token_classes(outlined: DataFrame) -> DataFrame:
    """Classes of tokens that most pages of a host have equally often, in their order on the page."""
    sizes = outlined.groupBy("host").agg(F.count("*").alias("n_pages")).filter(F.col("n_pages") >= LEAST_PAGES)
    each = outlined.select("host", "page", F.posexplode(F.arrays_zip("tokens", "counts")).alias("place", "token"))
    occurring = each.groupBy("host", "token.tokens").agg(
        F.count("*").alias("pages"), F.avg("place").alias("place"),
        F.expr("bit_xor(xxhash64(page, token.counts))").alias("vector"))
    common = occurring.join(sizes, "host").filter((F.col("pages") >= LEAST_PAGES) & (2 * F.col("pages") > F.col("n_pages")))
    # No page lists more tokens than it has, so a host has at most two pages' worth of common ones.
    classes = common.groupBy("host", "pages", "vector").agg(F.sort_array(F.collect_list(F.struct("place", "tokens"))).alias("t"))
    return classes.select("host", "pages", "vector", F.col("t.tokens").alias("own")).filter(F.size("own") >= LEAST_TOKENS)


def deduced_templates(outlined: DataFrame) -> DataFrame:
    """Text tokens that belong to the template of each host."""
    larger = Window.partitionBy("host").orderBy(F.desc("pages"), "vector").rowsBetween(Window.unboundedPreceding, -1)
    nested = token_classes(outlined).withColumn("above", F.flatten(F.collect_list("own").over(larger)))
    with_text = nested.filter(F.exists("own", lambda token: token.bitwiseAND(F.lit(1)) == 1))
    met = outlined.join(with_text, "host").filter(F.array_contains("tokens", F.col("own")[0]))
    side_by_side = F.array_intersect("tokens", F.concat("above", "own"))
    valid = F.slice(side_by_side, F.array_position(side_by_side, F.col("own")[0]).cast("int"), F.size("own")) == F.col("own")
    classes = met.groupBy("host", "vector", "own").agg(F.bool_and(valid).alias("valid")).filter("valid")
    texts = F.filter(F.flatten(F.collect_list("own")), lambda token: token.bitwiseAND(F.lit(1)) == 1)
    return classes.groupBy("host").agg(texts.alias("template"))


def slots(blocks: list[Block], template: set[int]) -> list[Block]:
    """Blocks that the template leaves open.

    Where the template holds half of a text or more, the pages are copies of one article, and all of it stays.
    """
    left = [b for b in blocks if b.token not in template]
    return left if 2 * sum(len(b.text) for b in left) > sum(len(b.text) for b in blocks) else blocks


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of each page in ``text``, and its code points in ``n_chars``.

    ``pages`` has url and html; columns named text or n_chars are replaced, others stay.
    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments don't count as
    text. Blocks are joined by line ends. A page that is null, empty or without text has an empty
    text. Equal pages count once for the template and each have a row; pages without a host share one.
    """
    once = cut_lineage(outlines(pages).dropDuplicates(["host", "page"]))
    templates = cut_lineage(deduced_templates(once))
    size = templates.agg(F.sum(F.size("template") * 8 + F.length("host") + 32)).first()[0] or 0
    kept = [name for name in pages.columns if name.lower() not in ("text", "n_chars")]
    known = pages.select(F.struct(*kept).alias("row"), "html", host_of(F.col("url")).alias("host")).join(
        F.broadcast(templates) if size <= BROADCAST_BYTES else templates, "host", "left").drop("host")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            texts = []
            for html, template in zip(batch.column("html"), batch.column("template").to_pylist()):
                blocks = Page(html.as_py() or "").text_blocks()
                texts.append("\n".join(b.text for b in slots(blocks, set(template or ()))))
            yield pa.record_batch({"row": batch.column("row"), "text": pa.array(texts, pa.string())})

    schema = known.select("row", F.lit("").alias("text")).schema
    return known.mapInArrow(read, schema).select("row.*", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
