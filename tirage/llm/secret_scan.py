"""Secrets in documents, found through a trigram index and verified by pattern."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.corpus import corpus_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. The group must have ``least`` characters, or a match is dropped."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
MOST_STRINGS = 64  # alternatives followed at once when a query is derived


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text must hold to match: for every clause, all trigrams of one of its sets.

    Derived from the pattern: literals, alternatives, small classes and optional
    parts are spelled out into strings, up to the next part that could be
    anything. Trigrams are lower-case. An empty list means that the pattern has no
    mandatory trigram.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> set[str]:
        if all(len(s) >= 3 for s in strings):
            sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
            clauses.append(sorted((x for x in sets if not any(y < x for y in sets)), key=sorted))
        return {""}

    def spelled(items) -> set[str] | None:
        """All strings the parts can match, or None if they are too many."""
        strings = {""}
        for item in items:
            options = choices(*item)
            if options is None or len(strings) * len(options) > MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in options}
        return strings

    def choices(kind, value) -> set[str] | None:
        name = str(kind)
        if name == "LITERAL":
            return {chr(value).lower()}
        if name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if name == "SUBPATTERN":
            return spelled(value[3])
        if name == "BRANCH":
            parts = [spelled(x) for x in value[1]]
            return None if None in parts else set().union(*parts)
        if name == "MAX_REPEAT" and value[1] == 1:
            option = spelled(value[2])
            return None if option is None else option | ({""} if value[0] == 0 else set())
        return None

    strings = {""}
    for item in re._parser.parse(pattern):
        options = choices(*item)
        if options is None or len(strings) * len(options) > MOST_STRINGS:
            strings = close(strings)
        if options is not None:
            strings = {a + b for a in strings for b in options}
    close(strings)
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: a row ``trigram``, ``doc_id`` for each of the trigrams a text holds."""
    lowered = docs.where("text IS NOT NULL").select("doc_id", F.lower("text").alias("text"))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(F.col("text"), g))
    # An inner explode would first filter by the array's size, and so search every text twice.
    return lowered.select(F.explode_outer(present).alias("trigram"), "doc_id").where("trigram IS NOT NULL")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and ``kinds``: the rules whose trigram query the postings of a document meet."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({g for q in queries.values() for clause in q for grams in clause for g in grams})
    if not trigrams:
        return docs.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    held = {g: F.col(f"held.`{i}`") for i, g in enumerate(trigrams)}

    def met(query) -> Column:
        return reduce(Column.__and__, (reduce(Column.__or__, (
            reduce(Column.__and__, (held[g] for g in sorted(grams))) for grams in clause)) for clause in query))

    by_doc = trigram_postings(docs, trigrams).groupBy("doc_id").agg(F.struct(*(
        F.bool_or(F.col("trigram") == g).alias(str(i)) for i, g in enumerate(trigrams))).alias("held"))
    kinds = F.array_compact(F.array(*(F.when(met(q), F.lit(k)) for k, q in queries.items())))
    return by_doc.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, order: int) -> Column:
    """Spans of a rule's matches, from the matches and the texts between them."""
    steps = F.transform(f"match_{order}", lambda m, i: F.struct(
        F.char_length(F.get(f"between_{order}", i)).alias("gap"), F.char_length(m).alias("length"),
        (F.char_length(F.get(f"value_{order}", i)) >= rule.least).alias("kept")))
    nothing = F.array().cast("array<struct<start:int,order:int,end:int>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), (start + x["length"]).alias("end"))
        return F.struct((start + x["length"]).alias("at"),
                        F.when(x["kept"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.when(F.size(f"match_{order}") > 0, F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda done: done["spans"])
    ).otherwise(nothing)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with an array column ``secrets`` of ``start``, ``order`` and ``end`` added.

    Matches are found leftmost first and without overlap per rule, over the whole
    text; places count code points, ``end`` is exclusive, ``order`` is the rule's
    place in ``rules``, and spans are sorted by ``start``, then ``order``. A rule
    with mandatory trigrams runs only on the documents that its trigram query
    finds in the index; the others run on every text.

    Null and empty texts have no spans. Rows that repeat a ``doc_id`` are each
    scanned on their own text. Other columns are kept; one named ``secrets`` is
    replaced.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    found = candidates(docs, rules).toDF("candidate_id", "candidate_kinds")
    source = docs.select("doc_id", "text", F.struct(*kept).alias("row"))
    todo = source.join(found, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    columns = []
    for order, rule in enumerate(rules):
        pattern = F.lit(rule.pattern)
        wanted = F.col("text").isNotNull()
        if trigram_query(rule.pattern):
            wanted &= F.coalesce(F.array_contains("candidate_kinds", rule.kind), F.lit(False))
        wanted &= F.col("text").rlike(rule.pattern)
        columns += [
            F.when(wanted, F.regexp_extract_all("text", pattern, F.lit(0))).alias(f"match_{order}"),
            F.when(wanted, F.regexp_extract_all("text", pattern, F.lit(rule.group))).alias(f"value_{order}"),
            F.when(wanted, F.split("text", rule.pattern, -1)).alias(f"between_{order}")]
    spans = F.array_sort(F.concat(*(_spans(rule, order) for order, rule in enumerate(rules))))
    return todo.select("row", *columns).select("row.*", spans.alias("secrets"))


def redact(found: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``find_secrets`` with every span replaced by its kind in brackets.

    Of overlapping spans, the first gives the name. The column ``secrets`` is dropped.
    """
    kinds = F.array(*(F.lit(f"[{r.kind}]") for r in rules))

    def step(done: Column, x: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, x["start"] - done["at"])
        return F.when(x["start"] >= done["at"], F.struct(
            x["end"].alias("at"), F.concat(done["out"], gap, F.get(kinds, x["order"])).alias("out"))).otherwise(
            F.struct(F.greatest(done["at"], x["end"]).alias("at"), done["out"].alias("out")))

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda done: F.concat(done["out"], F.substring(
                            F.col("text"), done["at"] + 1, F.char_length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets")


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["order"]), x["start"], x["end"])), ",")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and spans by kind."""
    found = find_secrets(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda x: x["order"] < len(BASE_RULES))

    def count(order: int) -> Column:
        return F.size(F.filter("secrets", lambda x: x["order"] == order)).cast("long")

    counts = (count(order).alias(f"n_{rule.kind}") for order, rule in enumerate(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(base, RULES), 256).alias("base_sha256"),
                        _listed(F.col("secrets"), RULES).alias("spans"))
