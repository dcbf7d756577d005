"""Bronze by day, for a lake that is appended to, compacted and trimmed while it is read.

Every write goes to a folder of its own, with one subfolder per ``ingest_date`` (the UTC date of the
ticks; null without a usable time). A list of live subfolders, replaced in one step, says which of them make up the
lake. So readers see all of a load or nothing, and a day's old files or its compacted ones, never a mix.

Loads are numbered per source, and the list keeps the last number of each. A load that is delivered again adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from quotelake.functions.timefn import epoch_date
from quotelake.sources.state import State
from quotelake.spec import BRONZE_SCHEMA

DAY = "ingest_date"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _day(live: dict) -> str:
    """The date of a live folder as text, or ``NO_DATE``."""
    return live["folder"].rpartition("=")[2]


def _merged(parts: Iterable[dict]) -> dict[str, list[int]]:
    """The first and last load of each source in several live folders."""
    loads: dict[str, list[int]] = {}
    for part in parts:
        for source, (first, last) in part["loads"].items():
            known = loads.get(source, [first, last])
            loads[source] = [min(first, known[0]), max(last, known[1])]
    return loads


def is_counted(live: dict, counted: dict[str, int]) -> bool:
    """Whether ``counted`` (the last load of each source) covers all loads of a live folder."""
    inside = [last <= counted.get(source, -1) for source, (_, last) in live["loads"].items()]
    partly = [first <= counted.get(source, -1) for source, (first, _) in live["loads"].items()]
    if any(partly) and not all(inside):
        raise ValueError(f"{live['folder']} mixes loads that were counted with others that were not")
    return all(inside)


class DailyLake:
    """The Bronze lake in folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._data = spark, f"{root.rstrip('/')}/data"
        self._state = State(spark, f"{root.rstrip('/')}/live")
        self._made: set[str] = set()

    def _folder(self, name: str):
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._data}/{name}")
        return path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()), path

    def _write(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` to a new folder, by day; returns the day folders."""
        name = f"write={uuid.uuid4().hex}"
        rows.write.partitionBy(DAY).parquet(f"{self._data}/{name}")
        files, pattern = self._folder(f"{name}/{DAY}=*")
        made = [f"{name}/{s.getPath().getName()}" for s in files.globStatus(pattern) or []]
        self._made.update(made)
        return made

    def live(self) -> dict:
        """``loads``, the last load of each source, and ``folders``: each live ``folder`` with its ``loads``."""
        return {"loads": {}, "folders": []} | self._state.read()[1]

    def append(self, rows: DataFrame, source: str, number: int = 0) -> bool:
        """Add load ``number`` of ``source``; False if it, or a later one, is there already.

        ``rows`` are Bronze rows, with any further columns: files that landed before lack those, and keep their content.
        Loads of one source come in ascending order.
        """
        def is_new(lake: dict) -> bool:
            return lake.get("loads", {}).get(source, -1) < number

        if not is_new(self.live()):
            return False
        made = self._write(rows.withColumn(DAY, epoch_date(F.col("extraction_timestamp"))))
        new = [{"folder": f, "loads": {source: [number, number]}} for f in made]

        def added(lake: dict) -> dict | None:
            if not is_new(lake):
                return None
            return {"loads": lake.get("loads", {}) | {source: number}, "folders": lake.get("folders", []) + new}

        lake = self._state.change(added)
        landed = not new or new[0] in lake["folders"]
        if not landed:  # another run delivered the same load meanwhile
            self._delete(made)
        return landed

    def read(self, schema: StructType = BRONZE_SCHEMA, folders: list[dict] | None = None) -> DataFrame:
        """The live rows with the columns of ``schema`` and ``ingest_date``; columns that a file lacks are null.

        ``folders`` limits the rows to some of the live folders. A filter on ``ingest_date`` skips the other days' files.
        """
        whole = StructType([*schema.fields, StructField(DAY, DateType())])
        paths = [f"{self._data}/{f['folder']}" for f in (self.live()["folders"] if folders is None else folders)]
        if not paths:
            return self._spark.createDataFrame([], whole)
        return self._spark.read.schema(whole).option("basePath", self._data).parquet(*paths).select(whole.fieldNames())

    def days(self) -> list[str]:
        """The dates that have live rows, ``NO_DATE`` for rows without one."""
        return sorted({_day(f) for f in self.live()["folders"]})

    def compact(self, day: str, schema: StructType = BRONZE_SCHEMA, target_bytes: int = 128 << 20,
                counted: dict[str, int] | None = None) -> bool:
        """Rewrite the files of one ``day`` as files of about ``target_bytes``; False if there was nothing to gain.

        ``schema`` names all columns to keep. Rows of the day that land meanwhile stay in files of their own, and no other day is touched. With
        ``counted``, only loads up to those numbers are merged, so that the later ones can still be told apart.
        """
        old = [f for f in self.live()["folders"] if _day(f) == day and (counted is None or is_counted(f, counted))]
        sizes = [files.getContentSummary(path) for files, path in (self._folder(f["folder"]) for f in old)]
        wanted = max(1, -(-sum(s.getLength() for s in sizes) // target_bytes))
        if sum(s.getFileCount() for s in sizes) <= wanted:
            return False
        new = {"folder": f"write={uuid.uuid4().hex}/{DAY}={day}", "loads": _merged(old)}
        # Small files are read together, so each new file comes from a few of them without a shuffle.
        rows = self.read(schema, old).drop(DAY).coalesce(wanted)
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{self._data}/{new['folder']}")
        self._made.add(new["folder"])

        def swapped(lake: dict) -> dict | None:
            if any(f not in lake["folders"] for f in old):
                return None
            return lake | {"folders": [f for f in lake["folders"] if f not in old] + [new]}

        if new not in self._state.change(swapped)["folders"]:  # another run compacted or removed the day meanwhile
            self._delete([new["folder"]])
            return False
        return True

    def remove_before(self, keep_from: str, counted: dict[str, int]) -> list[str]:
        """Take the days before ``keep_from`` (a date) out of the lake, as far as ``counted`` covers their loads.

        Files that this object wrote are deleted. The paths of all others are returned, for the storage's own expiry rules.
        Rows without a date stay.
        """
        gone: list[str] = []

        def trimmed(lake: dict) -> dict | None:
            old = [f for f in lake.get("folders", []) if _day(f) != NO_DATE and _day(f) < keep_from and is_counted(f, counted)]
            gone[:] = [f["folder"] for f in old]
            return lake | {"folders": [f for f in lake["folders"] if f not in old]} if old else None

        self._state.change(trimmed)
        own = [f for f in gone if f in self._made]
        self._delete(own)
        return [f"{self._data}/{f}" for f in gone if f not in own]

    def _delete(self, made: list[str]) -> None:
        for name in made:
            if name in self._made:
                files, path = self._folder(name)
                files.delete(path, True)
                self._made.discard(name)
