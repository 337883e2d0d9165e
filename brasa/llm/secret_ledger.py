"""Secret scans over a history of texts: each distinct content is scanned once for each version of the rules."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.session import ensure_checkpointing


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


# A private key reaches to its END line. If another marker or none follows, it takes the headers and lines of base64
# below BEGIN; breaks may be escaped or quoted. Loops are possessive, so long texts need no deep recursion.
_BREAK = r"""(?:[\s>#*"',]|\\[nrt])"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?>[\s\S]*?-----)END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}++(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:{_BREAK}++[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++"
    r"(?:(?:\r?\n|\\n)[\x20\t>#*]*+[A-Za-z0-9+/]++={0,2}+(?=\s*+\z|[\x20\t]*+[\r\n\\\"']))?+)?+)")

# Runs that are too short never match the last three patterns, which finds the same as dropping them later.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("pem", _PRIVATE_KEY, 0, 0),
)

#: Matches that are gathered at a time.
BLOCK = 128

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Character spans of a rule's matches (end exclusive), from the lengths of the text between them."""
    pattern = F.lit(rule.pattern)
    # A match and the text before it, for each match; split() returns one more piece than there are matches.
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.coalesce(F.length(step["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                 F.lit(rule.kind).alias("kind")))
        good = F.length(step["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(good, F.concat(done["found"], found)).otherwise(done["found"]).alias("found"))

    none = F.array().cast(SPAN)

    def add_up(steps: Column) -> Column:
        """Arrays are copied as they grow, so a block of matches is gathered before it joins the rest."""
        def add_block(done: Column, first: Column) -> Column:
            start = F.struct(done["at"].alias("at"), none.alias("found"))
            block = F.aggregate(F.slice(steps, first, F.lit(BLOCK)), start, add)
            return F.struct(block["at"].alias("at"), F.concat(done["found"], block["found"]).alias("found"))

        start = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.aggregate(F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK)), start, add_block)["found"]

    # Inside a lambda the steps have a name, so the text is not searched again for every block.
    found = F.transform(F.array(steps), add_up)[0]
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def _version(rules: tuple[Rule, ...]) -> Column:
    return F.sha2(F.lit(repr(rules)), 256)


def scan_history(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``blob`` and ``findings`` to every row of ``versions``, which has a ``text`` for each path and revision.

    ``ledger`` is a folder that holds a row for each content and rule version
    scanned so far; only contents that it lacks are scanned, once however many
    paths hold them, and appended. ``findings`` has the spans of all rules in
    order of start, then rule. A null text counts as empty; columns of
    ``versions`` with the names of results are replaced.
    """
    spark = versions.sparkSession
    versions = versions.withColumn("blob", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    empty = spark.createDataFrame([], f"blob binary, findings {SPAN}, rules string")
    # The first entry makes the folder readable, also when there is nothing to scan.
    empty.write.mode("append").partitionBy("rules").parquet(f"{ledger}/scans")
    known = spark.read.schema(empty.schema).parquet(f"{ledger}/scans").where(F.col("rules") == _version(rules))
    unseen = (versions.select("blob", F.coalesce("text", F.lit("")).alias("text"))
              .join(known, "blob", "left_anti").dropDuplicates(["blob"]))
    found = F.array_sort(F.concat(*[spans(F.col("text"), rule, rank) for rank, rule in enumerate(rules)]))
    (unseen.select("blob", found.alias("findings"), _version(rules).alias("rules"))
     .write.mode("append").partitionBy("rules").parquet(f"{ledger}/scans"))
    scanned = spark.read.schema(empty.schema).parquet(f"{ledger}/scans").where(F.col("rules") == _version(rules))
    # A scan that was repeated after a failure leaves equal rows. Written first, so that the join can split a content
    # that many paths hold.
    ensure_checkpointing(spark)
    return versions.drop("findings").join(scanned.select("blob", "findings").dropDuplicates(["blob"]).checkpoint(), "blob")


def span_list(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redacted(text: Column, findings: Column, mark: str = "[REDACTED]") -> Column:
    """The text with every finding replaced; findings that overlap or touch get one mark."""
    def cut(done: Column, f: Column) -> Column:
        gap = f["start"] > done["at"]
        more = F.concat(done["out"], F.substring(text, done["at"] + 1, f["start"] - done["at"]), F.lit(mark))
        return F.struct(F.when(gap | (done["at"] == 0) & (done["out"] == ""), more).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], f["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    whole = F.aggregate(findings, start, cut, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.greatest(F.length(text) - done["at"], F.lit(0)))))
    return F.when(F.size(findings) > 0, whole).otherwise(text)
