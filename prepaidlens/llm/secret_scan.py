"""Finding secrets in texts with a trigram index.

Each rule is a regular expression. From it a Boolean trigram query is derived:
alternatives joined by OR, each an AND of the three-letter pieces that any
match must contain. An inverted index maps those trigrams to the texts that
contain them; intersecting its postings leaves few candidate texts per rule,
and only those are verified with the expression. A rule with an alternative
that forces no trigram is run over every text.

Everything runs as DataFrame expressions. Only the trigrams that some rule
asks for are indexed, so the index stays far smaller than the texts.
"""

from __future__ import annotations

import re._constants as op
import re._parser as regex_parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import let, read_documents

GAP = "\0"
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least
    ``min_length`` characters. Patterns must read alike in Java and Python."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# A private key up to its END line. Where that is missing, up to the end of its
# base64: long runs in any layout, and shorter ones that fill or end a line.
# Possessive loops keep Java from recursing once per character.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\s*(?:Proc-Type|DEK-Info): [^\r\n]*+)*+"
    r"(?:[^A-Za-z0-9+/=-]{1,16}+[A-Za-z0-9+/=]{20,}+"
    r"|(?:\r?\n[>\x20\t]*+|(?:\\r)?\\n)[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\\"']|(?![\s\S])))"
    r"|\x20[A-Za-z0-9+/]++={1,2})*+)")

# Kinds in the order that breaks ties between spans with the same start.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")


def _literal_forms(nodes) -> list[str]:
    """The literal text a match may consist of, one string per alternative,
    with a gap where anything may stand."""
    forms = [""]
    for kind, value in nodes:
        if kind is op.LITERAL:
            parts = [chr(value)]
        elif kind is op.SUBPATTERN:
            parts = _literal_forms(value[3])
        elif kind is op.BRANCH:
            parts = [form for branch in value[1] for form in _literal_forms(branch)]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            parts = [form + GAP for form in _literal_forms(value[2])]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
            parts = ["", *_literal_forms(value[2])]
            parts = [GAP] if any(GAP in p for p in parts) else parts
        else:
            parts = [GAP]
        if len(forms) * len(parts) > MOST_ALTERNATIVES:
            parts = [GAP]
        forms = [a + b for a, b in product(forms, parts)]
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of lower-case trigrams that a match needs, or None when a
    match needs none."""
    found = set()
    for form in _literal_forms(regex_parser.parse(pattern)):
        runs = form.lower().split(GAP)
        trigrams = frozenset(r[i:i + 3] for r in runs for i in range(len(r) - 2))
        if not trigrams:
            return None
        found.add(trigrams)
    return sorted(found, key=sorted)


def _text_key(doc_id: Column, text: Column) -> Column:
    # Two texts under one key would only make both candidates.
    return F.xxhash64(doc_id, text)


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows (key, rules): positions of the rules whose trigram query the text meets."""
    queries = [(i, j, sorted(alt)) for i, rule in enumerate(rules)
               for j, alt in enumerate(trigram_query(rule.pattern) or [])]
    asked = sorted({t for _, _, alt in queries for t in alt})
    postings = (docs.where(F.col("text").isNotNull())
                .select(_text_key(F.col("doc_id"), F.col("text")).alias("key"),
                        F.explode(let(F.lower("text"), lambda low: F.filter(
                            F.array(*[F.lit(t) for t in asked]), lambda t: F.contains(low, t)))).alias("trigram")))
    needs = docs.sparkSession.createDataFrame(
        [(t, i, j, len(alt)) for i, j, alt in queries for t in alt] or [("", -1, 0, 1)],
        "trigram string, rule int, alternative int, needed int")
    return (postings.distinct().join(F.broadcast(needs), "trigram")
            .groupBy("key", "rule", "alternative", "needed").agg(F.count(F.lit(1)).alias("n"))
            .where("n = needed").groupBy("key").agg(F.collect_set("rule").alias("rules")))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches as structs (start, order, end, kind), in code points."""
    pattern = F.lit(rule.pattern)

    def located(matches: Column) -> Column:
        gaps = F.split(text, rule.pattern, -1)
        checked = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
        pieces = F.arrays_zip(gaps.alias("gap"), matches.alias("hit"), checked.alias("value"))
        none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

        def step(acc: Column, p: Column) -> Column:
            start = acc["at"] + F.length(p["gap"])
            end = start + F.coalesce(F.length(p["hit"]), F.lit(0))
            span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                            F.lit(rule.kind).alias("kind"))
            keep = F.coalesce(F.length(p["value"]) >= rule.min_length, F.lit(False))
            return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], F.array(span)))
                            .otherwise(acc["spans"]).alias("spans"))

        spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                            lambda acc: acc["spans"])
        return F.when(F.size(matches) > 0, spans).otherwise(none)

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), located)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``_spans``: all secrets by start, then by the order of the rules.

    Needs the columns doc_id and text; others pass through. A null text holds
    no secret. Repeated rows are scanned separately and alike.
    """
    found = candidates(docs, rules).withColumnRenamed("key", "_key").withColumnRenamed("rules", "_rules")
    keyed = docs.withColumn("_own_key", F.coalesce(_text_key(F.col("doc_id"), F.col("text")), F.lit(0)))
    joined = keyed.join(found, F.col("_own_key") == F.col("_key"), "left")
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    each = []
    for i, rule in enumerate(rules):
        spans = rule_spans(text, rule, i)
        if trigram_query(rule.pattern) is not None:
            spans = F.when(F.array_contains("_rules", i), spans).otherwise(none)
        each.append(spans)
    return joined.select(*docs.columns, F.sort_array(F.concat(*each)).alias("_spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined; the end is exclusive."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by ``mask`` and ``n_chars``, if there, brought up to date.

    Overlapping secrets are masked together. Texts without secrets are unchanged.
    """
    text = F.col("text")

    def step(acc: Column, s: Column) -> Column:
        piece = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        shown = F.when(s["start"] >= acc["at"], F.concat(acc["out"], piece, F.lit(mask))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), shown.alias("out"))

    masked = F.aggregate(F.col("_spans"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    found = find_secrets(docs, rules)
    changed = F.size("_spans") > 0
    out = found.withColumn("_masked", F.when(changed, masked).otherwise(text))
    new = {"text": F.col("_masked")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("_masked").cast("long")).otherwise(F.col("n_chars"))
    return out.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of the three basic kinds."""
    docs = find_secrets(read_documents(spark, tables_dir).select("doc_id", "text"))
    spans = F.col("_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return docs.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                       F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                       listed(spans).alias("spans"))
