"""URL filter by host reputation, learned from pages whose outcome is known.

Few pages of a host are labelled, so a host's rate of bad pages leans on that of its
registered domain, the domain's on its public suffix, and the suffix's on all
pages. How much each leans is learned as well: the more the rates within a parent
differ beyond chance, the less weight the parent has. A page is blocked where even the
lower bound of its host's rate is too high. Fixed rules come before reputation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.session import cut_lineage

LEVELS = ("everything", "suffix", "domain", "host")

# A few public suffixes of two labels, for callers without the full list. Where no suffix of a
# list fits, a host's suffix is its last label.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "com.mx", "gov.uk", "org.uk")

# Rules of the page query: (host, path, verdict).
PAGE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """Host of a url with A-Z lower-cased; empty for a null url or one without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path of a url without query and fragment; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits a page, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def with_parents(df: DataFrame, suffixes: Iterable[str] = LONG_SUFFIXES) -> DataFrame:
    """Add the registered domain and public suffix of ``host``, and the root above all suffixes.

    ``suffixes`` are rules as in the Public Suffix List: ``co.uk``, ``*.ck`` for every name
    under ck, ``!www.ck`` for an exception. The longest that fits holds, an exception before all.
    """
    labels = F.split(F.regexp_replace("host", r"^.*@|:\d*$", ""), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), n), ".")
    rules: dict[tuple[bool, int], list[str]] = {}
    for rule in suffixes:
        rules.setdefault((rule.startswith("!"), rule.count(".") + 1), []).append(rule.lstrip("!"))
    taken = F.lit(1)
    for (exception, n), names in sorted(rules.items()):
        under = [name[2:] for name in names if name.startswith("*.")]
        fits = last(n).isin(*names) | last(n - 1).isin(*under) if under else last(n).isin(*names)
        taken = F.when((F.size(labels) >= n) & fits, n - exception).otherwise(taken)
    return df.withColumns({"everything": F.lit(""), "taken": taken}).withColumns(
        {"suffix": last(F.col("taken")), "domain": last(F.col("taken") + 1)}).drop("taken")


def host_reputation(outcomes: DataFrame, deviations: float = 1.645,
                    suffixes: Iterable[str] = LONG_SUFFIXES) -> DataFrame:
    """Posterior rate of bad pages of each host, with its lower bound.

    ``outcomes`` has a row per page: ``host`` and ``bad`` (true, false, or null
    where the outcome is unknown; such hosts get the rate of their domain). Returns
    host, labelled, bad_rate and bad_rate_low. Repeated pages count each time.
    """
    counts = cut_lineage(with_parents(outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("hits")), suffixes))
    above = counts.groupBy("everything").agg(((F.sum("hits") + 0.5) / (F.sum("n") + 1)).alias("rate"))
    for parent, level in zip(LEVELS, LEVELS[1:]):
        known = (counts.groupBy(level, parent).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
                 .join(above.withColumnRenamed("rate", "prior"), parent))
        weight = prior_weight(known)
        above = known.select(level, "n", ((F.col("hits") + weight * F.col("prior")) / (F.col("n") + weight)).alias("rate"),
                             (F.col("n") + weight + 1).alias("certainty"))
        above = above if level == "host" else above.select(level, "rate")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.col("certainty"))
    return above.select("host", F.col("n").alias("labelled"), F.col("rate").alias("bad_rate"),
                        F.greatest(F.lit(0.0), F.col("rate") - deviations * deviation).alias("bad_rate_low"))


def prior_weight(known: DataFrame) -> float:
    """Labelled pages that a parent's rate is worth: a moment estimate of the beta-binomial's spread."""
    chance = F.col("prior") * (1 - F.col("prior"))
    spread = F.pow(F.col("hits") - F.col("n") * F.col("prior"), 2) / F.col("n")
    row = known.filter("n > 0").agg(F.sum(spread - chance).alias("beyond"),
                                    F.sum(chance * (F.col("n") - 1)).alias("most")).first()
    alike = min(0.9, max(0.001, row.beyond / row.most)) if row.most else 0.1
    return 1 / alike - 1


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str, str], ...],
               most_bad: float = 0.5, suffixes: Iterable[str] = LONG_SUFFIXES) -> DataFrame:
    """Add host, path, rule, verdict and the host's ``bad_rate_low`` to pages with a ``url``.

    A rule decides where one fits; else a page is blocked if ``bad_rate_low``
    exceeds ``most_bad``. Hosts without outcomes are allowed. Columns of these
    names are replaced. ``suffixes`` are the public suffixes that ``with_parents`` takes.
    """
    made = ("host", "path", "rule", "verdict", "bad_rate_low")
    kept = pages.drop(*made).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_rate_low") > most_bad, "block").otherwise("allow")
    return (kept.join(host_reputation(outcomes, suffixes=suffixes).select("host", "bad_rate_low"), "host", "left")
            .withColumns({"rule": rule, "verdict": F.coalesce(verdict, learned)}))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page; a page is bad where the document it shows is labelled toxic or of low quality."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    shown = pages.select(host_of(F.col("url")).alias("host"),
                         F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:[/.]|$)", 1).alias("number"))
    outcomes = shown.join(labels, F.expr("try_cast(number AS bigint)") == F.col("doc_id"), "left").select("host", "bad")
    return judge_urls(pages, outcomes, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_rate_low")
