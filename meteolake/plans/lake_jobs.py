"""Jobs that write tables, run over a lake folder and return what they wrote.

Each function writes under a fresh folder below the session's shared
checkpoint folder (``spark.checkpoint.dir``) and reads the result back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from meteolake.functions import utc_date
from meteolake.operators import daily, merges, payloads
from meteolake.operators.joins import join_null_safe
from meteolake.plans.jobs import publish_reports, refine_current, refine_history, validate_silver
from meteolake.schemas import BEST_WORST_DAYS, SILVER_COLUMNS, SILVER_HISTORY, SILVER_READINGS
from meteolake.session import lineage_cut, scratch_path
from meteolake.sources.areas import read_near, write_by_area
from meteolake.sources.documents import explode_current, flatten_current, has_reading, refine_current_rows, usable_payloads
from meteolake.sources.landing import land_payloads
from meteolake.sources.reports import read_report, write_report
from meteolake.sources.silver import read_city_month, read_silver, write_silver
from meteolake.sources.tables import load_table, table_path
from meteolake.streaming.replay import ordered_slices


def refine_current_job(spark: SparkSession, root: str) -> DataFrame:
    """Refine all landed current payloads into a new silver table and read it back."""
    dst = scratch_path(spark, "silver-current")
    refine_current(spark, table_path(root, "raw_current"), dst)
    return read_silver(spark, dst)


def refine_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Refine all landed history documents into a new silver history table and read it back."""
    dst = scratch_path(spark, "silver-history")
    refine_history(spark, table_path(root, "raw_history"), dst)
    return read_silver(spark, dst, SILVER_HISTORY)


def publish_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three gold reports from the readings table; one row per report written."""
    return publish_reports(spark, table_path(root, "readings"), scratch_path(spark, "gold"))


def silver_of_readings(spark: SparkSession, root: str) -> str:
    """Folder of a new partitioned silver copy of a lake's readings."""
    dst = scratch_path(spark, "silver")
    write_silver(load_table(spark, root, "readings").select(*SILVER_COLUMNS), dst)
    return dst


def silver_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write readings as partitioned silver and read them back with the silver schema."""
    return read_silver(spark, silver_of_readings(spark, root))


def silver_city_month_slice(spark: SparkSession, root: str, city: str = "Valmora", month: str = "2025-01-01") -> DataFrame:
    """One city's readings for one month, read from partitioned silver with partition pruning."""
    return read_city_month(spark, silver_of_readings(spark, root), city, month)


def readings_near_place(
    spark: SparkSession,
    root: str,
    place: str = "Valmora",
    km: float = 1000,
    first: dt.date = dt.date(2025, 6, 1),
    last: dt.date = dt.date(2025, 8, 31),
) -> DataFrame:
    """Readings taken around a catalog place in one season, from silver laid out by area; none if the place has no coordinates.

    Of several places with the name, the one with the lowest location_id is the centre.
    """
    silver = scratch_path(spark, "silver-by-area")
    write_by_area(load_table(spark, root, "readings"), silver)
    named = load_table(spark, root, "locations").where((F.col("name") == place) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    centre = named.orderBy("location_id").select("lat", "lon").first()
    if centre is None:
        return spark.createDataFrame([], SILVER_READINGS)
    return read_near(spark, silver, *centre, km, first, last)


def validate_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Check all readings, set failing ones aside, and return the failures per rule and source."""
    return validate_silver(spark, table_path(root, "readings"), scratch_path(spark, "validation"))


def report_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Publish the best/worst days report as CSV and read it back with its schema."""
    dst = scratch_path(spark, "report-csv")
    write_report(daily.best_worst_days(load_table(spark, root, "readings")), dst)
    return read_report(spark, dst, BEST_WORST_DAYS)


def refine_batches_replace_partitions(spark: SparkSession, root: str, runs: int = 3) -> DataFrame:
    """Refine landing batches in order, each replacing only the silver partitions it touches.

    Sequential per-batch overwrites leave, for every (city, obs_date)
    partition, the rows of the last batch that wrote it.  A batch without a
    location or current object is skipped, as the daily job refuses it.  The
    batches are grouped into ``runs`` consecutive runs; inside a run that
    rule is applied by joining rows to the last batch of their partition, and
    each run is written with dynamic partition overwrite, so the table after
    the last run equals the table after the last batch.
    """
    dst = scratch_path(spark, "silver-batches")
    raw = load_table(spark, root, "raw_current")
    usable = has_reading(explode_current(usable_payloads(raw), keep=["batch_id"])).select("batch_id").distinct()
    rows = refine_current_rows(raw, keep=["batch_id"]).withColumn("city", F.nullif(F.col("city"), F.lit("")))
    # Batch ids only (a few per day of landing), to cut the sequence into runs.
    batch_ids = sorted(r[0] for r in usable.collect())
    step = max(1, -(-len(batch_ids) // runs))
    for start in range(0, len(batch_ids), step):
        chunk = batch_ids[start : start + step]
        run_rows = lineage_cut(rows.where(F.col("batch_id").isin(chunk)))
        last = run_rows.groupBy("city", "obs_date").agg(F.max("batch_id").alias("batch_id"))
        winners = join_null_safe(run_rows, last, ["city", "obs_date", "batch_id"], "left_semi")
        write_silver(winners.select(*SILVER_COLUMNS), dst, mode="replace_partitions")
    return read_silver(spark, dst)


UPSERT_PARTITIONS = ("observed_day",)
UPSERT_TABLE = T.StructType([*SILVER_READINGS.fields, T.StructField("observed_day", T.DateType())])


def merge_readings(spark: SparkSession, dst: str, batch: DataFrame) -> None:
    """Merge readings into the table at ``dst``: the latest processed_at of a key stays.

    The table is keyed by (city, country, observed_at, source) and
    partitioned by the UTC day of observed_at, which follows from the key; a
    later version with another obs_date replaces the row all the same.
    Merging a batch again changes nothing.
    """
    changes = batch.select(*SILVER_COLUMNS).withColumn("observed_day", utc_date("observed_at"))
    target = _read_or_none(spark, dst)
    if target is None:
        write_silver(merges.latest_versions(changes), dst, partition_by=UPSERT_PARTITIONS)
        return
    merged = lineage_cut(merges.upsert_partitions(read_silver(spark, dst, UPSERT_TABLE), changes, UPSERT_PARTITIONS))
    write_silver(merged, dst, mode="replace_partitions", partition_by=UPSERT_PARTITIONS)


def upsert_silver_readings(spark: SparkSession, root: str, parts: int = 3) -> DataFrame:
    """Merge readings into a silver table as a change feed, batch by batch.

    The second batch is applied twice, as after a failed run.
    """
    dst = scratch_path(spark, "silver-upsert")
    batches = ordered_slices(load_table(spark, root, "readings"), "processed_at", parts)
    for batch in batches[:2] + batches[1:] if len(batches) > 1 else batches:
        merge_readings(spark, dst, batch)
    return read_silver(spark, dst)


VERSION_COLUMNS = ["location_id", "valid_from", "valid_to", "name", "region", "country", "lat", "lon", "payloads"]


def location_attribute_history(spark: SparkSession, root: str, parts: int = 2) -> DataFrame:
    """Versioned history of each location's reported attributes, built batch by batch.

    The first slice of payloads (by landing time) builds the history table;
    each later slice's versions are merged in, closing or extending the open
    version of each location.
    """
    dst = scratch_path(spark, "location-versions")
    reported = payloads.reported_locations(load_table(spark, root, "raw_current"))
    history = None
    for i, batch in enumerate(ordered_slices(reported, "landed_at", parts)):
        fresh = merges.version_runs(
            batch, "location_id", ["landed_at", "payload_id"], payloads.ATTRIBUTES, utc_date("landed_at")
        )
        merged = fresh if history is None else merges.close_and_append_versions(
            history, fresh, "location_id", payloads.ATTRIBUTES
        )
        merged.write.mode("overwrite").parquet(f"{dst}/v{i}")
        history = spark.read.parquet(f"{dst}/v{i}")
    return history.withColumnRenamed("events", "payloads").select(*VERSION_COLUMNS)


def refresh_location_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the catalog with each location's most recently reported attributes."""
    dst = scratch_path(spark, "catalog")
    refreshed = payloads.refresh_location_catalog(load_table(spark, root, "locations"), load_table(spark, root, "raw_current"))
    refreshed.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def land_raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Land good payloads as JSON Lines, one folder per batch; one summary row per batch."""
    return land_payloads(spark, load_table(spark, root, "raw_current"), scratch_path(spark, "landing"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def incremental_best_worst_days(spark: SparkSession, root: str, parts: int = 3) -> DataFrame:
    """Keep the best/worst days report current as readings arrive in processed_at order.

    State is the daily aggregate (fixed-point sum and count per location,
    day and condition).  Each batch adds its own daily sums to the state,
    recomputes the report only for the locations it touched, and records its
    id in a ledger; a batch already in the ledger is skipped, so reprocessing
    changes nothing.  Tables are written as numbered versions.
    """
    base = scratch_path(spark, "incremental-report")
    readings = load_table(spark, root, "readings")
    batches = ordered_slices(readings, "processed_at", parts)
    schedule = list(enumerate(batches)) + [(len(batches) - 1, batches[-1])]
    keys = daily.DAILY_KEYS
    for batch_no, batch in schedule:
        ledger = _read_or_none(spark, f"{base}/ledger")
        applied = {r.batch for r in ledger.collect()} if ledger is not None else set()
        if batch_no in applied:
            continue
        version = len(applied)
        state = _read_or_none(spark, f"{base}/state/v{version - 1}") if version else None
        report = _read_or_none(spark, f"{base}/report/v{version - 1}") if version else None
        sums = daily.daily_sums(batch)
        state = sums if state is None else merges.add_daily_sums(state, sums, keys)
        state.write.mode("overwrite").parquet(f"{base}/state/v{version}")
        state = spark.read.parquet(f"{base}/state/v{version}")
        touched = batch.select("city", "country").distinct()
        fresh = daily.best_worst_from_daily(
            join_null_safe(daily.daily_from_sums(state), touched, ["city", "country"], "left_semi")
        )
        kept = report if report is None else join_null_safe(report, touched, ["city", "country"], "left_anti")
        new_report = fresh if kept is None else kept.unionByName(fresh)
        new_report.write.mode("overwrite").parquet(f"{base}/report/v{version}")
        spark.createDataFrame([(batch_no, version)], "batch int, version int").write.mode("append").parquet(f"{base}/ledger")
    ledger = spark.read.parquet(f"{base}/ledger")
    latest = max(r.version for r in ledger.collect())
    return spark.read.parquet(f"{base}/report/v{latest}")


def unified_observations(spark: SparkSession, root: str) -> DataFrame:
    """Readings refined from current payloads and from history documents, in one set.

    Payload documents with neither a location nor a reading are left out.
    """
    from meteolake.operators.unify import unified_observations as unify

    current = flatten_current(has_reading(explode_current(usable_payloads(load_table(spark, root, "raw_current")))))
    return unify(current,load_table(spark, root, "raw_history"), load_table(spark, root, "locations"))
