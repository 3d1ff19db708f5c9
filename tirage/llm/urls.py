"""URL filtering against a list of hosts, path prefixes and single pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.corpus import corpus_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCKS = 1 << 17     # 64-bit blocks of the Bloom filter: 2 MB, whatever the list's length
BITS_PER_KEY = 4

# Host, path prefix, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Parts of a host name that mark advertising and spam sites.
SPAM_WORDS = ("ads", "adserver", "betting", "casino", "pills", "poker", "porn", "viagra", "xxx")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for a null or a URL without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), UPPER, LOWER), part(2)


def page_key(host: Column, path: Column) -> Column:
    """Canonical form of one page: no scheme, ``www.``, query, fragment or closing slash."""
    return F.concat(F.lit("="), F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def _mask(key: Column) -> Column:
    """The bits of a key in its block."""
    spread = F.xxhash64(key, F.lit(1))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int"))
            for i in range(BITS_PER_KEY)]
    return reduce(Column.bitwiseOR, bits)


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """Verdict on every row of ``pages`` by its ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest that fits
    decides. ``listed`` has ``url``: pages to block where no rule fits, compared in
    canonical form. Everything else is allowed.

    Each distinct URL gets a key for every rule that could fit it and one for
    itself. A blocked Bloom filter of all listed keys, of fixed size, lets few
    others through to the exact join, which removes those too.

    Returns ``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``; columns of these names are replaced. Repeated rows are all kept; a
    null URL has an empty host and path and is allowed.
    """
    entries = rules.select(
        F.concat("host", "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict",
    ).unionByName(listed.select(page_key(*url_parts(F.col("url"))).alias("key")).where("key <> '='")
                  .select("key", F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict")))
    entries = entries.dropDuplicates(["key"])
    bloom = entries.groupBy(_block(F.col("key")).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())

    host, path = url_parts(F.col("url"))
    urls = pages.where("url IS NOT NULL").select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    prefixes = F.array_compact(F.array(*(
        F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))
    asked = urls.select("url", F.explode(F.array_distinct(F.array_append(
        keys, page_key(F.col("host"), F.col("path"))))).alias("key"))

    possible = asked.withColumn("block", _block(F.col("key"))).join(F.broadcast(bloom), "block").where(
        F.col("bits").bitwiseAND(_mask(F.col("key"))) == _mask(F.col("key")))
    hits = possible.select("url", "key").join(entries, "key")
    verdicts = hits.groupBy("url").agg(F.max_by(
        F.struct("rule", "verdict"), F.coalesce(F.length("rule"), F.lit(-1))).alias("by"))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.select(*kept).join(verdicts, "url", "left").select(
        *kept, host.alias("host"), path.alias("path"), F.col("by.rule").alias("rule"),
        F.coalesce("by.verdict", F.lit("allow")).alias("verdict"))


def spam_pages(pages: DataFrame) -> DataFrame:
    """URLs of pages on hosts whose name has a spam word as a part."""
    host, _ = url_parts(F.col("url"))
    return pages.where(F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, SPAM_WORDS)))).select("url")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page, by the standing rules and the pages of spam hosts."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules, spam_pages(pages)).select("page_id", "host", "path", "rule", "verdict")
