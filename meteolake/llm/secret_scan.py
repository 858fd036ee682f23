"""Secrets in document histories, scanned once per content and rule version.

A ledger holds the findings of every text ever scanned, keyed by the text's
SHA-256 and the version of the rules.  A run scans only texts that the ledger
lacks and joins all findings back to the documents that hold them.  The whole
path is built-in Spark functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.sources.commits import RUN, commit, new_run, read_runs

FINDINGS = "array<struct<start:bigint,kind:string,end:bigint>>"
_FINDING = T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("end", T.LongType())])
LEDGER = T.StructType(
    [
        T.StructField("blob_id", T.StringType()),
        T.StructField("rules_version", T.IntegerType()),
        T.StructField("findings", T.ArrayType(_FINDING)),
    ]
)


class Rule(NamedTuple):
    """A pattern whose leftmost matches are findings if ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


#: Kinds in the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # A run that is too short can hold no longer one, so the least length may stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Matches whose places are added up at once.
BLOCK = 200
#: Parts into which the documents of one text are split for a join.
SALTS = 8
#: Raise this with every change of the rules, so that known texts are scanned again.
RULES_VERSION = 1


def _matches(text: Column, rule: Rule, place: int) -> Column:
    """Findings of one rule, with code-point positions.

    What lies between matches comes from splitting at them, so the start of
    a match is the length of all pieces and matches before it.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda gap: F.length(gap).cast("long"))
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda match: F.length(match).cast("long"))
    long_enough = (
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda part: F.length(part) >= rule.least)
        if rule.group
        else F.transform(sizes, lambda size: size >= rule.least)
    )
    parts = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), long_enough.alias("good"))
    none = F.array().cast("array<struct<start:bigint,place:int,end:bigint>>")
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        finding = F.struct(begin.alias("start"), F.lit(place).alias("place"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["good"], F.concat(state["found"], F.array(finding))).otherwise(state["found"]).alias("found"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(
            block["found"],
            lambda one: F.struct((one["start"] + state["at"]).alias("start"), one["place"].alias("place"), (one["end"] + state["at"]).alias("end")),
        )
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], moved).alias("found"))

    def in_blocks(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(parts, first, BLOCK), start, step))

    # Adding to an array copies it, so findings are gathered in blocks, and the blocks then joined.
    # The array of one array lets the blocks share the matches instead of finding them again.
    blocks = F.flatten(F.transform(F.array(parts), in_blocks))
    found = F.aggregate(blocks, start, join, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(text: Column) -> Column:
    """All findings of a text, ordered by start and then by kind as listed; none for null or empty text."""
    found = F.array_sort(F.concat(*(_matches(F.coalesce(text, F.lit("")), rule, place) for place, rule in enumerate(RULES))))
    kinds = F.array(*(F.lit(rule.kind) for rule in RULES))
    return F.transform(
        found, lambda one: F.struct(one["start"].alias("start"), kinds[one["place"]].alias("kind"), one["end"].alias("end"))
    )


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows (blob_id, rules_version, findings) for the texts of ``docs`` that the ledger lacks.

    Copies of a text are one row.  Append the result to the ledger before the
    next run; with no ledger everything is scanned.
    """
    blobs = docs.select(blob_id(F.col("text")).alias("blob_id"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        seen = ledger.where(F.col("rules_version") == RULES_VERSION).select("blob_id")
        blobs = blobs.join(seen, "blob_id", "left_anti")
    return blobs.dropDuplicates(["blob_id"]).select(
        "blob_id", F.lit(RULES_VERSION).alias("rules_version"), find_secrets(F.col("text")).alias("findings")
    )


def update_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Scan the texts of ``docs`` that the ledger at ``path`` lacks, add them to it and return all of it.

    A run that stops leaves the ledger as it was.  Two runs at a time may scan
    a text twice; each text is returned once.
    """
    spark = docs.sparkSession
    known = read_runs(spark, path, "findings", LEDGER)
    run = new_run()
    scan_unseen(docs, known).write.parquet(f"{path}/findings/{RUN}={run}")
    commit(spark, path, run)
    return read_runs(spark, path, "findings", LEDGER).dropDuplicates(["blob_id", "rules_version"])


def _join_findings(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """``docs``, which have a ``blob_id``, with the current rules' ``findings``, null if there are none.

    Only texts with findings are joined.  Documents that share a text are
    spread over several tasks.
    """
    found = ledger.where((F.col("rules_version") == RULES_VERSION) & (F.size("findings") > 0)).select("blob_id", "findings")
    found = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    return docs.withColumn("salt", salt).join(found, ["blob_id", "salt"], "left")


def findings_by_document(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as (doc_id, blob_id, findings), with the current rules' findings."""
    rows = _join_findings(docs.select("doc_id", blob_id(F.col("text")).alias("blob_id")), ledger)
    return rows.select("doc_id", "blob_id", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def redact_secrets(text: Column) -> Column:
    """The text with each secret value replaced by ``[secret]``; the name it is assigned to stays."""
    for rule in RULES:
        if rule.group:
            keyword, value = rule.pattern.rsplit("(", 1)
            text = F.regexp_replace(text, f"({keyword})({value.removesuffix('+)')}{{{rule.least},}})", "$1[secret]")
        else:
            text = F.regexp_replace(text, rule.pattern, "[secret]")
    return text


def redact_documents(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """``docs`` with the secrets in their texts replaced; all rows and columns stay.

    Only texts for which the ledger holds findings are rewritten, so it must
    know all of them (:func:`update_ledger`); without one all are scanned.
    """
    ledger = scan_unseen(docs) if ledger is None else ledger
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"), blob_id(F.col("text")).alias("blob_id"))
    text = F.when(F.col("findings").isNotNull(), redact_secrets(F.col("row.text"))).otherwise(F.col("row.text"))
    return _join_findings(rows, ledger).select(*[text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
