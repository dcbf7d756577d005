"""The Bronze lake and the stored marts: Parquet folders on a shared file system.

* Bronze is an append-only folder written by the streaming sink. Spark's file sink keeps
  a commit log (``_spark_metadata``) beside the data; a batch read of the folder follows
  that log, so files left by failed or foreign writes are never read.
* A replaced table (Gold, a compacted Bronze) is a set of version folders ``v=<n>``.
  A new version is written completely, and Spark's job commit writes its ``_SUCCESS``
  marker last; readers take the greatest committed version. Readers therefore see the
  old or the new table, never a mix, and a failed write leaves no visible trace.
* Changed rows of such a table are appended as folders ``c=<n>``, numbered along with the
  versions. :func:`read_latest` takes each key's newest committed row, so an upsert rewrites
  nothing, and one that broke off is neither read nor in the way of its repetition.
* Each writer claims its number first, by a rename that fails where the name is taken, as on HDFS.
* Old folders are kept, as readers may still use them; expire them with the storage's own rules.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.functions.timefn import epoch_date
from quotelake.sources.state import State
from quotelake.spec import BRONZE_COLUMNS, BRONZE_SCHEMA

_NUMBERED = re.compile(r"/[vc]=(\d+)(?:/_SUCCESS)?$")


def lake_options(
    endpoint: str | None = None,
    path_style: bool = True,
    ssl: bool = True,
    timeout_ms: int = 60_000,
) -> dict[str, str]:
    """Session settings for a lake on an S3-compatible object store (``s3a://`` paths).

    Credentials are not set here: they come from the Hadoop credential provider chain
    (environment, instance profile, or a provider the cluster configures).
    """
    opts = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.connection.timeout": str(timeout_ms),
        "spark.hadoop.fs.s3a.connection.establish.timeout": str(timeout_ms),
        "spark.hadoop.fs.s3a.connection.acquisition.timeout": str(timeout_ms),
    }
    if endpoint:
        opts["spark.hadoop.fs.s3a.endpoint"] = endpoint
    return opts


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The Bronze rows of a lake folder, listed afresh on every call.

    When the folder was written by the streaming sink, only files recorded in its commit
    log are read.
    """
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def write_bronze_partitioned(bronze: DataFrame, path: str) -> None:
    """Write Bronze partitioned by ``ingest_date``, the UTC date of its epoch seconds.

    Rows without a usable time land in the null partition
    (``ingest_date=__HIVE_DEFAULT_PARTITION__``) and are kept.
    """
    with_date = bronze.select(*BRONZE_COLUMNS, epoch_date(F.col("extraction_timestamp")).alias("ingest_date"))
    with_date.write.mode("overwrite").partitionBy("ingest_date").parquet(path)


def read_bronze_date(spark: SparkSession, path: str, date: str) -> DataFrame:
    """The rows of one ``ingest_date`` partition; the filter prunes the other folders."""
    df = spark.read.parquet(path)
    return df.where(F.col("ingest_date") == F.lit(date).cast("date")).select(*BRONZE_COLUMNS, "ingest_date")


# -- versioned tables -----------------------------------------------------------------


def _numbers(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Numbers of the paths ``<kind>=<n>`` under ``root``, ascending, from one listing."""
    fs, pattern = _fs(spark, f"{root.rstrip('/')}/{kind}")
    found = (_NUMBERED.search(s.getPath().toString()) for s in fs.globStatus(pattern) or [])
    return sorted(int(m.group(1)) for m in found if m)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    return _numbers(spark, root, "v=*/_SUCCESS")


def claim_number(spark: SparkSession, root: str) -> int:
    """A number for the next folder under ``root``, past all that exist or that another writer has claimed."""
    taken = max(_numbers(spark, root, "[vc]=*"), default=0)
    claims = State(spark, f"{root.rstrip('/')}/_numbers")
    return claims.change(lambda old: {"last": max(old.get("last", 0), taken) + 1})["last"]


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version of the table at ``root``, or None."""
    vs = versions(spark, root)
    return f"{root.rstrip('/')}/v={vs[-1]}" if vs else None


def publish(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None,
            files: int | None = None, number: int | None = None, hidden: bool = False) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its folder.

    ``files`` coalesces the output to that many files (no shuffle). The new number is past
    every existing version folder, so a write that failed earlier (a folder without its
    commit marker) is neither reused nor ever read. A ``number`` claimed earlier gives the version its
    place among those of other writers: readers keep a higher one, even if it was finished first.
    A ``hidden`` version is not read before :func:`reveal`.
    """
    target = f"{root.rstrip('/')}/v={claim_number(spark, root) if number is None else number}"
    out = df.coalesce(files) if files else df
    writer = out.write.mode("errorifexists")
    if hidden:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def reveal(spark: SparkSession, folder: str) -> None:
    """Let readers have the ``hidden`` version in ``folder``, in one step."""
    fs, marker = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(marker, True).close()


def read_table(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Read the newest committed version of the table at ``root``."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def append_changes(spark: SparkSession, rows: DataFrame, root: str) -> str:
    """Add ``rows`` to the table at ``root``, each in place of the row with its key; returns their folder.

    A table has one writer at a time.
    """
    target = f"{root.rstrip('/')}/c={claim_number(spark, root)}"
    rows.write.mode("errorifexists").parquet(target)
    return target


def _parts(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    """The number of the newest committed version, if any, and those of all changes since."""
    base = versions(spark, root)[-1:]
    return base, [n for n in _numbers(spark, root, "c=*/_SUCCESS") if n > max(base, default=0)]


def has_changes(spark: SparkSession, root: str) -> bool:
    """Whether the table at ``root`` has changes that no version holds yet."""
    return bool(_parts(spark, root)[1])


def read_latest(spark: SparkSession, root: str, keys: list[str], schema: StructType) -> DataFrame:
    """The newest committed version of the table at ``root`` with all later changes; null keys are equal."""
    root = root.rstrip("/")
    base, changes = _parts(spark, root)
    if not base and not changes:
        raise FileNotFoundError(f"nothing committed under {root}")
    names, reader = schema.fieldNames(), spark.read.schema(schema)
    if not changes:
        return read_table(spark, root, schema).select(names)
    rows = reader.option("basePath", root).parquet(*[f"{root}/c={n}" for n in changes]).select(*names, "c")
    for n in base:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{root}/v={n}").select(*names, F.lit(n).alias("c")))
    newest = Window.partitionBy(*keys).orderBy(F.desc("c"))
    return rows.withColumn("__nth", F.row_number().over(newest)).where("__nth = 1").select(names)


def fold_changes(spark: SparkSession, root: str, keys: list[str], schema: StructType) -> str:
    """Publish the table with its changes as a new version, so that readers open fewer folders.

    Run it while nothing writes to the table, such as between two runs of a stream.
    """
    return publish(spark, read_latest(spark, root, keys, schema), root)


def compact(spark: SparkSession, source: str, root: str, target_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite the Parquet files of ``source`` as about ``target_bytes``-sized files.

    The scan packs small files into read splits of ``target_bytes`` and each split is
    written as one file, so the rewrite needs no shuffle. The result is published as a
    new version under ``root``; readers switch to it at once.
    """
    conf = spark.conf
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes",
            "spark.sql.files.minPartitionNum")
    before = {k: conf.get(k, None) for k in keys}
    conf.set("spark.sql.files.maxPartitionBytes", str(target_bytes))
    conf.set("spark.sql.files.openCostInBytes", "0")
    conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        return publish(spark, read_bronze(spark, source), root)
    finally:
        for k, v in before.items():
            if v is None:
                conf.unset(k)
            else:
                conf.set(k, v)
