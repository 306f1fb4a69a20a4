"""Tables kept up to date with the deliveries: the snapshot of current days and published monthly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.time import month_start
from smogline.operators.deliveries import KEY
from smogline.plans.bronze import BRONZE_CTE_SQL
from smogline.plans.common import SERIES, hourly_values
from smogline.plans.delta import WINNERS_CTE_SQL, delivery_store
from smogline.schema import HOUR_COLUMNS
from smogline.session import broadcast_if_small, conform, scratch_path, written
from smogline.sources.delivery_store import DeliveryStore, readings_of_winners
from smogline.sources.published import PublishedTable

MONTH = [*SERIES, "month"]


def delivery_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged snapshot of all deliveries: one row per station, pollutant and day, with its 24 hours."""
    hours = F.array(*[F.nanvl(h, F.lit(None).cast("double")) for h in HOUR_COLUMNS])
    rows = delivery_store(spark, data_dir).snapshot()
    return conform(
        rows.withColumns({"hours": hours, "n_batches": F.size("batches")}),
        "codi_eoi bigint, magnitud bigint, day date, hours array<double>, batch_id bigint, delivered_at timestamp, n_batches int",
    )


DELIVERY_COMPACTION_SQL = f"""WITH {WINNERS_CTE_SQL}
SELECT w.codi_eoi, w.magnitud, w.day, [{", ".join(f"CASE WHEN isnan(w.{h}) THEN NULL ELSE w.{h} END" for h in HOUR_COLUMNS)}] AS hours,
       w.batch_id, w.delivered_at, CAST(n.n AS INTEGER) AS n_batches
FROM win w JOIN (SELECT codi_eoi, magnitud, day, count(DISTINCT batch_id) AS n FROM valid GROUP BY 1, 2, 3) n
  ON w.codi_eoi = n.codi_eoi AND w.magnitud = n.magnitud AND w.day = n.day"""


def day_sums(hourly: DataFrame) -> DataFrame:
    """Number and total of each day's readings: joined by day, these are 24 times fewer rows to move than hours."""
    return hourly.groupBy(*SERIES, F.to_date("data_hora").alias("day")).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def publish_monthly_means(hourly: DataFrame, table: PublishedTable) -> None:
    """Publish the monthly mean of every series, one partition for each month, before any delivery counts."""
    means = hourly.groupBy(*SERIES, month_start("data_hora").alias("month")).agg(
        (F.sum("total") / F.sum("n")).alias("mean_valor"), F.sum("n").alias("n_readings")
    )
    rows = means.withColumns({"previous_mean": F.col("mean_valor"), "refreshed": F.lit(False)})
    table.publish(rows.repartition("month"), partition_by=["month"], note={"deliveries": 0})


def refresh_monthly_means(hourly: DataFrame, deliveries: DeliveryStore, table: PublishedTable) -> int:
    """Bring ``table`` up to date with the store's snapshot; returns how many months were rewritten.

    Only months with a day that changed since the last refresh are read and written.  There, a
    delivered day replaces all earlier readings of that day.  ``previous_mean`` stays the mean
    before any delivery.
    """
    spark, newest = table.spark, deliveries.snapshots.newest()
    last = table.note()["deliveries"]
    if newest == last:
        return 0
    days = deliveries.snapshot()
    version = [*KEY, "batch_id", "delivered_at", *HOUR_COLUMNS]
    changed = days.select(*version)
    if last:
        changed = changed.exceptAll(deliveries.snapshots.read(last).select(*version))
    touched = written(changed.select(*SERIES, month_start("day").alias("month")).distinct(), "touched-months")
    months = [r.month for r in touched.select("month").distinct().collect()]
    if not months:
        return 0

    # Dates in the filters prune partitions and row groups of all three tables.
    in_months = lambda at: month_start(at).isin(months)
    span = F.col("data_hora").between(F.lit(min(months)).cast("timestamp_ntz"), F.add_months(F.lit(max(months)), 1).cast("timestamp_ntz"))
    few = broadcast_if_small(touched)
    before = day_sums(hourly.where(span & in_months("data_hora"))).withColumn("month", month_start("day"))
    before = before.join(few, MONTH, "left_semi").join(days.select(*KEY), KEY, "left_anti").select(*MONTH, "n", "total")
    after = readings_of_winners(days.where(in_months("day"))).withColumn("month", month_start("day")).join(few, MONTH, "left_semi")
    means = before.unionByName(after.select(*MONTH, F.lit(1).cast("long").alias("n"), F.col("valor").alias("total"))).groupBy(*MONTH).agg(
        (F.sum("total") / F.sum("n")).alias("new_mean"), F.sum("n").alias("new_n")
    )
    fresh = touched.join(means, MONTH, "left").withColumn("touched", F.lit(True))
    rows = table.read().where(F.col("month").isin(months)).join(fresh, MONTH, "full")
    hit = F.coalesce("touched", F.lit(False))
    rows = rows.select(
        *MONTH,
        F.when(hit, F.col("new_mean")).otherwise(F.col("mean_valor")).alias("mean_valor"),
        F.when(hit, F.coalesce("new_n", F.lit(0))).otherwise(F.col("n_readings")).alias("n_readings"),
        "previous_mean", (hit | F.coalesce("refreshed", F.lit(False))).alias("refreshed"),
    ).where("n_readings > 0 or previous_mean is not null")
    table.publish(rows.repartition("month"), partition_by=["month"], parts_only=True, note={"deliveries": newest})
    return len(months)


def monthly_means_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of every series, published from the export and then refreshed with the deliveries."""
    table, hourly = PublishedTable(spark, scratch_path(spark, "monthly-means")), hourly_values(spark, data_dir)
    publish_monthly_means(hourly, table)
    refresh_monthly_means(hourly, delivery_store(spark, data_dir), table)
    return conform(
        table.read(),
        "codi_eoi bigint, magnitud bigint, month date, mean_valor double, n_readings bigint, previous_mean double, refreshed boolean",
    )


MONTHLY_MEANS_REFRESH_SQL = f"""WITH {BRONZE_CTE_SQL}, {WINNERS_CTE_SQL},
old AS (SELECT codi_eoi, magnitud, CAST(data_hora AS DATE) AS day, valor FROM bronze WHERE codi_eoi IS NOT NULL AND magnitud IS NOT NULL),
new AS (
    SELECT o.* FROM old o WHERE NOT EXISTS (
        SELECT 1 FROM win w WHERE w.codi_eoi = o.codi_eoi AND w.magnitud = o.magnitud AND w.day = o.day)
    UNION ALL
    SELECT codi_eoi, magnitud, day, valor
    FROM (SELECT codi_eoi, magnitud, day, unnest([{", ".join(HOUR_COLUMNS)}]) AS valor FROM win) WHERE valor IS NOT NULL AND NOT isnan(valor)
),
b AS (SELECT codi_eoi, magnitud, CAST(date_trunc('month', day) AS DATE) AS month, avg(valor) AS mean_valor FROM old GROUP BY 1, 2, 3),
a AS (SELECT codi_eoi, magnitud, CAST(date_trunc('month', day) AS DATE) AS month, avg(valor) AS mean_valor, count(*) AS n FROM new GROUP BY 1, 2, 3),
t AS (SELECT DISTINCT codi_eoi, magnitud, CAST(date_trunc('month', day) AS DATE) AS month FROM win)
SELECT codi_eoi, magnitud, month, a.mean_valor, coalesce(a.n, 0) AS n_readings, b.mean_valor AS previous_mean, t.month IS NOT NULL AS refreshed
FROM a FULL JOIN b USING (codi_eoi, magnitud, month) LEFT JOIN t USING (codi_eoi, magnitud, month)"""
