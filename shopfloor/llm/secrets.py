"""Secret scan over a trigram inverted index.

Each rule is a regular expression. ``trigram_query`` derives from it which trigrams
any match must contain; ``trigram_postings`` lists, for those trigrams, the texts that
hold them; ``candidates`` intersects the lists rule by rule, and ``scan`` runs a rule's
expression only over its candidates. A rule without mandatory trigrams scans
every text.
"""

from __future__ import annotations

import re._parser
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``least`` is the shortest length of capture group ``group`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

#: Alternatives a query may have before the parts of a pattern that multiply them count as unknown.
MOST_ALTERNATIVES = 64
_GAP = "\0"


def _literals(tree) -> set[str]:
    """Texts, with ``_GAP`` for what is unknown, one of which each match has in lower case."""
    out = {""}
    for op, arg in tree:
        name = str(op)
        if name == "LITERAL":
            part = {chr(arg).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            part = {chr(a).lower() for _, a in arg}
        elif name == "SUBPATTERN":
            part = _literals(arg[-1])
        elif name == "BRANCH":
            part = set().union(*map(_literals, arg[1]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and arg[0] == 0 and arg[1] == 1:
            part = {"", *_literals(arg[2])}
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and arg[0] == arg[1] == 1:
            part = _literals(arg[2])
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and arg[0] >= 1:
            part = {x + _GAP for x in _literals(arg[2])}
        elif name == "AT":
            part = {""}
        else:
            part = {_GAP}
        if len(out) * len(part) > MOST_ALTERNATIVES:
            part = {_GAP}
        out = {a + b for a, b in product(out, part)}
    return out


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of trigrams, in lower case: a text that matches holds all of at least one set. Empty: no trigram is mandatory."""
    sets = []
    for text in _literals(re._parser.parse(pattern)):
        pieces = text.split(_GAP)
        sets.append(frozenset(p[i : i + 3] for p in pieces for i in range(len(p) - 2)))
    if frozenset() in sets:
        return []
    return sorted(sorted(s) for s in set(sets) if not any(o < s for o in sets))


def trigram_postings(docs: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index as rows ``(trigram, key)``: the texts that hold each of ``trigrams`` in any letter case."""
    low = docs.select(key, F.lower(text).alias("_low"))
    held = F.array(*(F.when(F.contains("_low", F.lit(t)), t) for t in trigrams))
    return low.select(F.explode(F.array_compact(held)).alias("trigram"), key)


def candidates(spark: SparkSession, index: DataFrame, queries: dict[str, list[list[str]]], key: str = "doc_id") -> DataFrame:
    """``key`` and ``rules``, the kinds whose query the text's trigrams satisfy; texts without any have no row."""
    clauses = [(kind, i, len(c), t) for kind, q in queries.items() for i, c in enumerate(q) for t in c]
    wanted = spark.createDataFrame(clauses, "kind string, clause int, needed int, trigram string")
    return (
        index.join(F.broadcast(wanted), "trigram")  # one row a trigram of a rule
        .groupBy(key, "kind", "clause", "needed")
        .agg(F.size(F.collect_set("trigram")).alias("held"))  # repeated rows list a trigram again
        .where("held = needed")
        .groupBy(key)
        .agg(F.collect_set("kind").alias("rules"))
    )


def find_spans(text: Column, rule: Rule) -> Column:
    """Leftmost matches of ``rule`` that do not overlap, as an array of ``(start, end, kind)`` in code points.

    The pieces of the text between the matches and the matches themselves take
    turns, so their lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"), F.transform(measured, F.length).alias("value"))
    none = F.array().cast("array<struct<start:long,end:long,kind:string,value:int>>")

    def add(s: Column, x: Column) -> Column:
        start = s["end"] + x["gap"]
        end = start + x["size"]
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"), x["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("end"), F.concat(s["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("end"), none.alias("spans")), add)["spans"]
    kept = F.transform(
        F.filter(spans, lambda x: x["value"] >= rule.least), lambda x: F.struct(x["start"], x["end"], x["kind"])
    )
    return F.when(F.rlike(text, pattern), kept).otherwise(F.array().cast("array<struct<start:long,end:long,kind:string>>"))


def scan(spark: SparkSession, docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``(start, end, kind)`` by start, then by the order of ``rules``.

    Positions count code points; ``end`` is exclusive. Spans of different kinds may
    overlap. A null text has an empty array. ``key`` may repeat or be null: the index
    knows a row by a hash of key and text, and rows that share one share their candidates.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    trigrams = sorted({t for q in indexed.values() for c in q for t in c})
    out = docs
    if trigrams:
        keyed = docs.withColumn("_row", F.xxhash64(key, text))
        found = candidates(spark, trigram_postings(keyed, trigrams, "_row", text), indexed, "_row")
        out = keyed.join(found.withColumnRenamed("rules", "_rules"), "_row", "left")
    spans = []
    for place, rule in enumerate(rules):
        at = F.transform(find_spans(F.col(text), rule), lambda x, p=place: F.struct(x["start"], F.lit(p).alias("place"), x["end"], x["kind"]))
        if rule.kind in indexed:
            at = F.when(F.array_contains("_rules", rule.kind), at)
        spans.append(F.coalesce(at, F.array().cast("array<struct<start:long,place:int,end:long,kind:string>>")))
    ordered = F.transform(F.array_sort(F.concat(*spans)), lambda x: F.struct(x["start"], x["end"], x["kind"]))
    return out.withColumn("secrets", ordered).drop("_rules", "_row")


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span of ``secrets`` replaced by ``mask``; spans that touch or overlap share one. Null stays null."""

    def add(s: Column, x: Column) -> Column:
        fresh = x["start"] > s["end"]
        first = s["end"] < 0
        begin = F.greatest(s["end"], F.lit(0))
        between = F.substring(text, (begin + 1).cast("int"), (x["start"] - begin).cast("int"))
        grown = F.when(fresh | first, F.concat(s["out"], between, F.lit(mask))).otherwise(s["out"])
        return F.struct(F.greatest(s["end"], x["end"]).alias("end"), grown.alias("out"))

    start = F.struct(F.lit(-1).cast("long").alias("end"), F.lit("").alias("out"))
    done = F.aggregate(secrets, start, add)
    rest = F.substring(text, (done["end"] + 1).cast("int"), F.length(text))
    return F.when(F.size(secrets) > 0, F.concat(done["out"], rest)).otherwise(text)
