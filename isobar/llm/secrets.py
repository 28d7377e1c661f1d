"""Finds credentials in texts through a trigram index.

Every rule is a regular expression. From it a Boolean query over trigrams is
derived: a list of alternatives, each a set of trigrams that any match must hold.
An inverted index lists, for each of those trigrams, the documents that contain it;
intersecting the postings gives the rule's candidates, and only these are searched
with the expression itself. Rules without mandatory trigrams search every text.

Everything runs as DataFrame expressions. Null texts count as empty. Documents that
share an id share their candidates, which changes nothing, as each text is searched
on its own. Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.tables import column


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of one of its groups (0: the match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
)
#: Alternatives a rule's query may have before the rule counts as having none.
MOST_ALTERNATIVES = 64


def _runs(tokens, starts: list[tuple[tuple[str, ...], str]]) -> list[tuple[tuple[str, ...], str]]:
    """Extend every alternative (finished literals, open literal) by a parsed sequence."""
    for kind, value in tokens:
        if kind is op.LITERAL:
            starts = [(done, open_ + chr(value)) for done, open_ in starts]
        elif kind is op.SUBPATTERN:
            starts = _runs(value[-1], starts)
        elif kind is op.BRANCH:
            starts = [end for branch in value[1] for end in _runs(branch, starts)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            starts = starts + _runs(value[2], starts)
        else:
            if kind is op.MAX_REPEAT and value[0] > 0:
                starts = _runs(value[2], starts)
            starts = [((*done, open_), "") for done, open_ in starts]
        starts = list(dict.fromkeys(starts))
    return starts


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of lower-case trigrams, one of which every match contains in full.

    An empty list means that some match need hold no trigram.
    """
    alternatives = []
    for done, open_ in _runs(_parser.parse(pattern), [((), "")]):
        grams = {t[i : i + 3] for t in (x.lower() for x in (*done, open_)) for i in range(len(t) - 2)}
        if grams not in alternatives:
            alternatives.append(grams)
    if len(alternatives) > MOST_ALTERNATIVES or not all(alternatives):
        return []
    return [a for a in alternatives if not any(b < a for b in alternatives)]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (``trigram``, ``doc_id``) of the given trigrams."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(F.col("lowered"), t))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each document with any, the kinds of secret whose trigram query it meets."""
    by_doc = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    met = []
    for rule in rules:
        holds = F.lit(False)
        for grams in trigram_query(rule.pattern):
            holds |= F.size(F.array_except(F.array(*[F.lit(g) for g in sorted(grams)]), F.col("trigrams"))) == 0
        met.append(F.when(holds, F.lit(rule.kind)))
    return by_doc.select("doc_id", F.array_compact(F.array(*met)).alias("kinds")).where(F.size("kinds") > 0)


def matches(text: Column, rule: Rule, order: int) -> Column:
    """All non-overlapping matches of a rule as structs (start, order, end, kind)."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    held = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    span = "struct<start:int,order:int,end:int,kind:string>"

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["whole"])
        found = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(x["held"]) >= rule.least, F.array(found)).otherwise(F.array().cast(f"array<{span}>"))
        return F.struct(end.alias("at"), F.concat(state["found"], kept).alias("found"))

    zipped = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), held.alias("held"))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))
    found = F.aggregate(zipped, first, add, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{span}>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its ``secrets``: structs (start, order, end, kind) by position."""
    docs = docs.select(column(docs, "doc_id", "long"), F.coalesce(column(docs, "text", "string"), F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    needed = sorted({g for query in queries.values() for grams in query for g in grams})
    if needed:
        chosen = candidates(trigram_index(docs, needed), rules).withColumnRenamed("doc_id", "candidate_id")
        docs = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    else:
        docs = docs.withColumn("kinds", F.lit(None).cast("array<string>"))
    found = []
    for order, rule in enumerate(rules):
        every = matches(F.col("text"), rule, order)
        asked = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) if queries[rule.kind] else F.lit(True)
        found.append(F.when(asked, every))
    return docs.select("doc_id", F.sort_array(F.flatten(F.array_compact(F.array(*found)))).alias("secrets"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return found.select(
        "doc_id", *[count(rule.kind) for rule in BASE_RULES],
        F.sha2(text(base).cast("binary"), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans"),
    )
