"""Find secrets in texts through a trigram inverted index.

Each rule's regular expression is turned into a Boolean query on trigrams that
any match must contain.  The index lists, for each such trigram, the texts that
hold it; intersecting the lists gives the candidates of a rule, and only these
are searched with the regular expression.  A rule without mandatory trigrams
searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.llm.common import documents, whole_text


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of a group of it (0: the whole match)."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=8, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: Kinds that the counts and the digest of the report cover.
REPORTED = ("assign", "access", "hex")

#: Stands for text of any length between two literal parts of a pattern.
GAP = "\0"


def literal_forms(pattern) -> list[str]:
    """The literal parts of every way to match a parsed pattern, with GAP where anything may stand."""
    forms = [""]
    for kind, value in pattern:
        if kind is op.LITERAL:
            found = [chr(value)]
        elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
            found = [chr(v) for _, v in value]
        elif kind is op.SUBPATTERN:
            found = literal_forms(value[-1])
        elif kind is op.BRANCH:
            found = [form for branch in value[1] for form in literal_forms(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            found = ["", *literal_forms(value[2])]
        else:
            found = [GAP]
        forms = [a + b for a, b in product(forms, found)]
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a text that matches holds all of at least one set.

    Empty if some match needs no trigram, so that every text must be searched.
    """
    sets = {frozenset(part[i:i + 3] for part in form.lower().split(GAP) for i in range(len(part) - 2))
            for form in literal_forms(regex_parser.parse(pattern))}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def build_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of ``texts`` (doc_id, text_key, text): one row (trigram,
    doc_id, text_key) for each of the given trigrams in a text, letters in either case."""
    lowered = texts.select("doc_id", "text_key", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", "text_key", F.explode(held).alias("trigram"))


def find_candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Rules (an array of kinds) that each text may match, by intersecting postings."""
    clauses = [(rule.kind, number, len(needed), trigram) for rule in rules
               for number, needed in enumerate(trigram_query(rule.pattern)) for trigram in sorted(needed)]
    clauses_df = texts.sparkSession.createDataFrame(clauses, "kind string, clause int, needed int, trigram string")
    postings = build_index(texts, sorted({c[-1] for c in clauses}))
    return (postings.join(F.broadcast(clauses_df), "trigram")
            .groupBy("doc_id", "text_key", "kind", "clause", "needed").agg(F.count_distinct("trigram").alias("held"))
            .filter("held = needed")
            .groupBy("doc_id", "text_key").agg(F.collect_set("kind").alias("candidates")))


def match_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches: array of (start, rank, end, kind), in code points.

    The texts between matches and the matches themselves add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("between"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("checked"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(part["checked"]) >= rule.least,
                                                F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in each text: doc_id and ``found``, an array of (start, rank, end, kind) by start, then rule order.

    One row for each input row; a null text is empty; repeated rows give equal
    rows; other columns are ignored.  Matches of one rule do not overlap, those
    of two rules may.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("text_key", F.xxhash64("text"))
    candidates = find_candidates(texts, rules).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "candidates")
    joined = texts.join(candidates, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")),
                        "left")
    spans = []
    for rank, rule in enumerate(rules):
        found = match_spans(F.col("text"), rule, rank)
        if trigram_query(rule.pattern):
            found = F.when(F.array_contains("candidates", rule.kind), found)
        spans.append(F.coalesce(found, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")))
    return joined.select("doc_id", F.array_sort(F.concat(*spans)).alias("found"))


def joined_spans(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(docs: DataFrame) -> DataFrame:
    """Counts of assigned secrets, access keys and long hex strings in each text,
    a digest of their spans, and the spans of all rules."""
    found = find_secrets(docs)
    def of(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in REPORTED],
        F.sha2(joined_spans(of(*REPORTED)), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"))


def secrets_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets_report(documents(spark, data_dir))
