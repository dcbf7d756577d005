"""The warehouse refresh: Bronze lake -> Silver view -> Gold table.

A refresh rebuilds Silver and Gold from the whole lake, so rows that arrive late revise
the hours they belong to. ``late_merge`` is the incremental alternative: it recomputes
only the hours that a new load touches.

Refreshes may overlap. Each takes its place in line before it looks at the lake, and of those that are done, readers get
the one with the last place, whichever finished last.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.functions.timefn import epoch_date, epoch_hour, ntz_to_epoch
from quotelake.operators.checks import failing_rows
from quotelake.operators.joins import broadcast_if_small
from quotelake.operators.layers import SILVER_COLUMNS, SILVER_ROWS, gold, silver
from quotelake.sources import lake
from quotelake.functions.money import cent_mean, cent_mean_parts
from quotelake.spec import ASSETS, BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA

# Ticks without a price are kept by design, so the tests of price columns only report.
BLOCKING = ("extracted_at", "trend_hour", "total_heartbeat_ticks_received")


def publish_silver_view(
    spark: SparkSession, bronze_path: str, name: str = "silver", lasting: bool = False
) -> DataFrame:
    """Publish Silver over the current Bronze files as view ``name``.

    The view is temporary, or a ``lasting`` one of the catalog, which other sessions can read too.

    The view is kept as SQL text over the folder, which is listed again each time the view is
    read, so it also sees files that land later. A folder without any file gives a fixed empty view.
    """
    kind = "VIEW" if lasting else "TEMPORARY VIEW"
    rows, columns = _rows_of(spark, bronze_path, BRONZE_SCHEMA), ", ".join(SILVER_COLUMNS)
    spark.sql(f"CREATE OR REPLACE {kind} `{name}` AS SELECT {columns} FROM {rows} WHERE {SILVER_ROWS}")
    return spark.table(f"`{name}`")


def _rows_of(spark: SparkSession, path: str, schema: StructType) -> str:
    """SQL for the rows of a Parquet folder, which may have no file yet."""
    if spark.read.schema(schema).parquet(path).inputFiles():
        return f"parquet.`{path}`"
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    return f"(SELECT {nulls} WHERE false)"


def _by_day(gold_df: DataFrame) -> DataFrame:
    return gold_df.withColumn("trend_date", epoch_date(ntz_to_epoch(F.col("trend_hour"))))


def save_gold(
    spark: SparkSession, gold_df: DataFrame, gold_root: str, number: int | None = None, hidden: bool = False
) -> str:
    """Store ``gold_df`` as the next version of the Gold table, one folder per UTC day.

    Each day's rows go to one file (Gold holds at most 24 rows a day). Readers switch to
    the new version atomically; returns its folder. ``number`` and ``hidden`` are those of :func:`lake.publish`.
    """
    by_day = _by_day(gold_df).repartition("trend_date")
    return lake.publish(spark, by_day, gold_root, partition_by=["trend_date"], number=number, hidden=hidden)


@dataclass
class Refresh:
    """A refresh that has looked at the lake: its place in line, and Silver and Gold over the files found then."""

    spark: SparkSession
    gold_root: str
    number: int
    silver: DataFrame
    gold: DataFrame

    def finish(self, name: str | None = None) -> str:
        """Store Gold and return its folder; ``name`` then stands for the newest Gold in the catalog."""
        path = save_gold(self.spark, self.gold, self.gold_root, self.number)
        if name:
            publish_gold_view(self.spark, self.gold_root, name)
        return path

    def finish_tested(self, blocking: Collection[str] = BLOCKING, name: str | None = None) -> DataFrame:
        """Store Gold, but let readers have it only if no test of a ``blocking`` column fails.

        Returns the report, one row per test: ``table_name``, ``column_name``, ``test``, ``failing_rows`` and ``blocking``.
        What is tested is the stored Gold itself. After a failure readers keep the Gold they have, and the
        failed version stays hidden.
        """
        path = save_gold(self.spark, self.gold, self.gold_root, self.number, hidden=True)
        stored = self.spark.read.schema(GOLD_SCHEMA).parquet(path).select(*GOLD_COLUMNS)
        tests = failing_rows(self.silver, "silver").union(failing_rows(stored, "gold", unique=("trend_hour",)))
        report = tests.withColumn("blocking", F.col("column_name").isin(*blocking))
        results = report.collect()  # one row per test
        if not any(r["blocking"] and r["failing_rows"] for r in results):
            lake.reveal(self.spark, path)
            if name:
                publish_gold_view(self.spark, self.gold_root, name)
        return self.spark.createDataFrame(results, report.schema)


def begin_refresh(spark: SparkSession, bronze_path: str, gold_root: str, view: str = "silver") -> Refresh:
    """Take a place in line, then fix Silver and Gold to the files that the lake has now."""
    number = lake.claim_number(spark, gold_root)
    silver_df = publish_silver_view(spark, bronze_path, view)
    return Refresh(spark, gold_root, number, silver_df, gold(silver_df))


def refresh(spark: SparkSession, bronze_path: str, gold_root: str, view: str = "silver", name: str | None = None) -> str:
    """Rebuild Silver and Gold from the whole lake; Gold is replaced as a new version.

    Returns the folder of the new Gold version. With a ``name``, SQL readers in any session find the newest Gold under it.
    """
    return begin_refresh(spark, bronze_path, gold_root, view).finish(name)


def read_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    """The current Gold table."""
    return lake.read_latest(spark, gold_root, ["trend_hour"], GOLD_SCHEMA)


def publish_gold_view(
    spark: SparkSession, gold_root: str, name: str = "gold"
) -> DataFrame:
    """Name the current Gold table ``name`` in the catalog, for SQL readers in any session.

    Changes appended since the last refresh are merged into a new version first. Readers keep the version that they
    have until the name is published again, which a refresh that is given the name does itself.
    """
    if lake.has_changes(spark, gold_root):
        lake.fold_changes(spark, gold_root, ["trend_hour"], GOLD_SCHEMA)
    named = None
    # Another refresh may have finished meanwhile and named its version first.
    while named != (newest := lake.current_path(spark, gold_root)):
        rows, columns = _rows_of(spark, newest, GOLD_SCHEMA), ", ".join(GOLD_COLUMNS)
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM {rows}")
        named = newest
    return spark.table(f"`{name}`")


def staleness(silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Ticks of every hour that Silver or Gold has, in both: where they differ, Gold lags behind."""
    hours = silver_df.groupBy(epoch_hour(ntz_to_epoch(F.col("extracted_at"))).alias("trend_hour"))
    stored = gold_df.select("trend_hour", F.col("total_heartbeat_ticks_received").alias("gold_ticks"))
    none = F.lit(0).cast("long")
    return hours.agg(F.count(F.lit(1)).alias("silver_ticks")).join(stored, "trend_hour", "full").select(
        "trend_hour", F.coalesce("silver_ticks", none).alias("silver_ticks"), F.coalesce("gold_ticks", none).alias("gold_ticks")
    )


@dataclass
class MergeResult:
    """Outcome of :func:`late_merge`: the folder of changed Gold rows and the hours it recomputed."""

    gold_path: str
    touched_hours: DataFrame


def late_merge(
    spark: SparkSession, gold_root: str, new_bronze: DataFrame, all_bronze: DataFrame
) -> MergeResult:
    """Upsert Gold with a new Bronze load, recomputing only the hours the load touches.

    ``all_bronze`` is the lake including the new load. Touched hours are the hours of the
    new load's Silver rows; only the lake's Silver rows of those hours are aggregated
    again, and they replace (or add) exactly those Gold rows. They are stored as changes
    beside the current version, so no other row is rewritten.
    Running the same merge again recomputes the same rows, so it is safe to repeat.
    """
    hour = epoch_hour(ntz_to_epoch(F.col("extracted_at")))
    touched = silver(new_bronze).select(hour.alias("trend_hour")).distinct()
    touched_b = broadcast_if_small(touched)
    # The touched span, stated on the raw epoch column, lets the lake scan skip files and
    # row groups outside it before the exact semi-join on the touched hours.
    span = touched_b.agg(
        F.min(ntz_to_epoch(F.col("trend_hour"))).alias("lo"),
        F.max(ntz_to_epoch(F.col("trend_hour"))).alias("hi"),
    ).first()
    if span["lo"] is not None:
        ts = F.col("extraction_timestamp")
        all_bronze = all_bronze.where((ts >= F.lit(span["lo"])) & (ts < F.lit(span["hi"] + 3600)))
    affected = silver(all_bronze).withColumn("__hour", hour).join(
        touched_b.withColumnRenamed("trend_hour", "__hour"), "__hour", "left_semi"
    ).drop("__hour")
    path = lake.append_changes(spark, gold(affected).select(*GOLD_COLUMNS), gold_root)
    return MergeResult(path, touched)


def load_revisions(old_bronze: DataFrame, new_bronze: DataFrame) -> DataFrame:
    """Gold hours that adding ``new_bronze`` to ``old_bronze`` created or revised.

    Both Gold versions come from one aggregation per hour, side by side in one row: the
    "before" means average the old load's prices only, the "after" means all of them.
    Each table is scanned once and one shuffle (after map-side partial aggregation)
    carries a few rows per hour; no join is needed.
    """
    tagged = old_bronze.select(*BRONZE_COLUMNS, F.lit(False).alias("__new")).unionByName(
        new_bronze.select(*BRONZE_COLUMNS, F.lit(True).alias("__new"))
    )
    rows = silver(tagged, keep=("__new",)).withColumn(
        "trend_hour", epoch_hour(ntz_to_epoch(F.col("extracted_at")))
    )
    old = ~F.col("__new")
    merged = rows.groupBy("trend_hour").agg(
        *[p for a in ASSETS for p in cent_mean_parts(F.when(old, F.col(f"{a}_usd")), f"{a}_b")],
        *[p for a in ASSETS for p in cent_mean_parts(F.col(f"{a}_usd"), f"{a}_a")],
        F.count_if(old).alias("old_ticks"),
        F.count(F.lit(1)).alias("ticks_after"),
    ).withColumn("ticks_before", F.when(F.col("old_ticks") > 0, F.col("old_ticks")))
    side_by_side = merged.select(
        "trend_hour",
        "ticks_before",
        "ticks_after",
        *[
            c
            for a in ASSETS
            for c in (
                F.when(F.col("ticks_before").isNotNull(), cent_mean(f"{a}_b")).alias(f"{a}_before"),
                cent_mean(f"{a}_a").alias(f"{a}_after"),
            )
        ],
    )
    return _changed(side_by_side)


def _changed(side_by_side: DataFrame) -> DataFrame:
    """Rows of hours that are new or differ in any column (nulls and NaN compare equal)."""
    same = F.col("ticks_before").eqNullSafe(F.col("ticks_after"))
    for x in ASSETS:
        same = same & F.col(f"{x}_before").eqNullSafe(F.col(f"{x}_after"))
    change = F.when(F.col("ticks_before").isNull(), F.lit("new")).when(~same, F.lit("revised"))
    return side_by_side.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "trend_hour", "change", "ticks_before", "ticks_after",
        *[c for x in ASSETS for c in (f"{x}_before", f"{x}_after")],
    )
