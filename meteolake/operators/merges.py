"""Merging changes into tables that outlive one run: silver upserts, versioned
location attributes and an incrementally maintained best/worst report.

Without a table format that supports MERGE, a merge here reads the affected
slice of the target, combines it with the changes using associative and
idempotent rules (latest version wins, sums add up), cuts the lineage with a
checkpoint and writes the result back over exactly that slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.joins import join_null_safe

READING_KEY = ["city", "country", "observed_at", "source"]


def latest_versions(rows: DataFrame, key: Sequence[str] = READING_KEY, version: str = "processed_at") -> DataFrame:
    """One row per key: the greatest ``version``, then the greatest remaining values.

    The maximum of a struct is commutative, associative and idempotent, so
    merging batches in any split, any order, or more than once gives the same
    table.  Partial aggregation keeps one candidate per key per task.
    """
    others = [c for c in rows.columns if c not in key and c != version]
    best = rows.groupBy(*key).agg(F.max(F.struct(version, *others)).alias("_v"))
    return best.select(*key, *[F.col(f"_v.{c}").alias(c) for c in [version, *others]]).select(*rows.columns)


def upsert_partitions(
    target: DataFrame, changes: DataFrame, partition_by: Sequence[str], key: Sequence[str] = READING_KEY
) -> DataFrame:
    """Rows that replace the target partitions touched by ``changes`` after merging them in.

    The partition columns must follow from the key, so that all versions of a
    row lie in one partition and none is left behind in another.  The caller
    writes the result with dynamic partition overwrite.
    """
    affected = changes.select(*partition_by).distinct()
    current = join_null_safe(target, affected, list(partition_by), "left_semi")
    return latest_versions(current.unionByName(changes.select(*target.columns)), key)


def version_runs(
    events: DataFrame,
    entity: str,
    order: Sequence[str],
    attributes: Sequence[str],
    bucket: F.Column,
) -> DataFrame:
    """Versions of an entity's attributes: maximal runs of consecutive equal values.

    ``events`` are ordered per entity by ``order``; ``bucket`` (a function of
    the first order column, such as its day) splits each entity's stream so
    one entity with many events is spread over many tasks.  Inside a bucket a
    ``lag`` finds changes; a small table with each bucket's last values and
    row offset links consecutive buckets.  Returns one row per version:
    entity, attributes, ``valid_from`` (first order value), ``valid_to`` (the
    next version's start, NULL for the latest) and ``events`` (run length).
    ``entity`` must not be NULL.
    """
    first_order = order[0]
    rows = events.select(entity, *order, *attributes, bucket.alias("_bucket"), F.struct(*attributes).alias("_a"))
    in_bucket = Window.partitionBy(entity, "_bucket").orderBy(*order)
    marked = rows.select(
        "*",
        F.lag("_a").over(in_bucket).alias("_prev_a"),
        F.row_number().over(in_bucket).alias("_pos"),
        F.lead(F.lit(1)).over(in_bucket).isNull().alias("_is_last"),
    )
    # One row per non-empty bucket: its last attributes and its size.
    tails = marked.where("_is_last").select(entity, "_bucket", F.col("_a").alias("_last_a"), F.col("_pos").alias("_size"))
    by_bucket = Window.partitionBy(entity).orderBy("_bucket")
    links = tails.select(
        entity,
        "_bucket",
        F.lag("_last_a").over(by_bucket).alias("_before"),
        F.coalesce(F.sum("_size").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    previous = F.when(F.col("_pos") == 1, F.col("_before")).otherwise(F.col("_prev_a"))
    is_first_overall = (F.col("_pos") == 1) & (F.col("_offset") == 0)
    starts = marked.join(links, [entity, "_bucket"]).where(is_first_overall | ~F.col("_a").eqNullSafe(previous))
    ordered = Window.partitionBy(entity).orderBy(*order)
    index = F.col("_offset") + F.col("_pos")
    versions = starts.select(
        entity,
        *attributes,
        F.col(first_order).alias("valid_from"),
        index.alias("_index"),
        F.lead(first_order).over(ordered).alias("valid_to"),
        F.lead(index).over(ordered).alias("_next_index"),
    )
    totals = tails.groupBy(entity).agg(F.sum("_size").alias("_total"))
    return (
        versions.join(totals, entity)
        .withColumn("events", (F.coalesce(F.col("_next_index"), F.col("_total") + 1) - F.col("_index")).cast("bigint"))
        .drop("_index", "_next_index", "_total")
    )


def close_and_append_versions(history: DataFrame, fresh: DataFrame, entity: str, attributes: Sequence[str]) -> DataFrame:
    """Merge newly observed versions into a version history (a type-2 dimension).

    ``fresh`` holds the versions of events newer than everything in
    ``history``.  Its first version per entity continues the open version
    when the attributes are equal (the run grows and takes the first fresh
    version's end); otherwise the open version is closed at the first fresh
    version's start.  Returns the merged history.
    """
    attrs = F.struct(*attributes)
    cols = [entity, *attributes, "valid_from", "valid_to", "events"]
    ranked = fresh.withColumn("_r", F.row_number().over(Window.partitionBy(entity).orderBy("valid_from")))
    heads = ranked.where("_r = 1").select(
        entity,
        attrs.alias("_head_a"),
        F.col("valid_from").alias("_head_from"),
        F.col("valid_to").alias("_head_to"),
        F.col("events").alias("_head_n"),
    )
    open_rows = history.where(F.col("valid_to").isNull()).join(heads, entity, "left")
    continues = F.col("_head_a").isNotNull() & attrs.eqNullSafe(F.col("_head_a"))
    updated_open = open_rows.select(
        entity,
        *attributes,
        "valid_from",
        F.when(continues, F.col("_head_to"))
        .when(F.col("_head_a").isNotNull(), F.col("_head_from"))
        .otherwise(F.lit(None).cast("timestamp"))
        .alias("valid_to"),
        F.when(continues, F.col("events") + F.col("_head_n")).otherwise(F.col("events")).alias("events"),
    )
    continued = open_rows.where(continues).select(entity, F.lit(True).alias("_cont"))
    fresh_rest = ranked.join(continued, entity, "left").where(~((F.col("_r") == 1) & F.col("_cont").eqNullSafe(True)))
    closed = history.where(F.col("valid_to").isNotNull())
    return closed.select(*cols).unionByName(updated_open.select(*cols)).unionByName(fresh_rest.select(*cols))


def add_daily_sums(state: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """State plus a batch's sums, per key (NULL keys group together)."""
    return (
        state.unionByName(delta)
        .groupBy(*keys)
        .agg(F.sum("units").alias("units"), F.sum("n").alias("n"))
    )
