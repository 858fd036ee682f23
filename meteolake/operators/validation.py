"""Checks of silver readings against what the reports rely on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import utc_date
from meteolake.operators.joins import join_null_safe
from meteolake.schemas import SILVER_COLUMNS

RULES = ("no_place", "no_day", "no_potential", "humidity_range", "wrong_day", "repeated", "unpaired")
_DAY = ["city", "country", "obs_date"]


def _broken(repeated: Column) -> Column:
    """Names of the broken rules, in the order of RULES."""
    checks = {
        "no_place": F.col("city").isNull() | (F.col("city") == "") | F.col("country").isNull(),
        "no_day": F.col("obs_date").isNull(),
        "no_potential": F.col("temp_c").isNull() | F.col("humidity_pct").isNull(),
        "humidity_range": ~F.col("humidity_pct").between(0, 100),
        "wrong_day": F.abs(F.date_diff("obs_date", utc_date("observed_at"))) > 1,
        "repeated": repeated,
        "unpaired": F.col("_unpaired").isNotNull(),
    }
    return F.array_compact(F.array(*[F.when(checks[rule], F.lit(rule)) for rule in RULES]))


def failing_readings(readings: DataFrame) -> DataFrame:
    """Readings that break a rule, with the ``rules`` they break and the number of equal ``readings`` that do so.

    Equal rows are folded before they are checked.  The first of them breaks
    the rules of its content, the others ``repeated`` as well, so n equal rows
    give at most two here.  NULL equals NULL.
    """
    days = readings.where("source IN ('API', 'Model')").groupBy(*_DAY).agg(F.bool_or(F.col("source") == "API").alias("observed"))
    unpaired = days.where("NOT observed").select(*_DAY, F.lit("Model").alias("source"), F.lit(True).alias("_unpaired"))
    folded = readings.groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    checked = join_null_safe(folded, unpaired, [*_DAY, "source"], "left")
    first = F.struct(_broken(F.lit(False)).alias("rules"), F.lit(1).cast("long").alias("readings"))
    others = F.struct(_broken(F.lit(True)).alias("rules"), (F.col("_copies") - 1).alias("readings"))
    return checked.select(*SILVER_COLUMNS, F.inline(F.array(first, others))).where("readings > 0 AND size(rules) > 0")


def count_failures(readings: DataFrame, failing: DataFrame) -> DataFrame:
    """(rule, source, readings, failures) for every rule and source, also where nothing fails."""
    sources = readings.groupBy("source").agg(F.count(F.lit(1)).alias("readings"))
    every = sources.select(F.explode(F.array(*map(F.lit, RULES))).alias("rule"), "source", "readings")
    failures = failing.select("source", "readings", F.explode("rules").alias("rule")).groupBy("rule", "source").agg(F.sum("readings").alias("failures"))
    return join_null_safe(every, failures, ["rule", "source"], "left").select("rule", "source", "readings", F.coalesce("failures", F.lit(0)).alias("failures"))
