"""The stored detection table: Parquet written load by load, with a log of finished loads.

Layout under the table folder::

    data/version=V/load=L/year=Y/month=M/part-*.parquet   rows that load L inserted
    _files/load=L/                                        one record per file of load L
    _quarantine/load=L/                                   rows that broke the schema
    _loads/                                               one record per finished load

A load writes only to folders of its own. Its last step appends one record to
``_loads``; until then readers see nothing of it, and a load that fails leaves
the table as it was. A rebuild is a load that starts a new version, which hides
all earlier loads. A correction starts a new version as well, but the records
of the files stay: the table goes on with the same history. Files are partitioned by detection year and month and,
inside each file, sorted by a coarse location cell and satellite so that
Parquet statistics let time, satellite and box filters skip most of the data.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from brasa.operators.hotspots import STORED_COLUMNS
from brasa.session import read_if_written

# Bits of the id below the load sequence number: the line number within a file.
LINE_BITS = 40

# Size of the location cell used to order rows inside files, in degrees.
CELL_DEGREES = 0.1

TABLE_COLUMNS = ["id", *STORED_COLUMNS]
ROWS = (
    "id bigint, lat decimal(10,6), lon decimal(10,6), data timestamp_ntz, satelite string, pais string, estado string, "
    "municipio string, bioma string, geom struct<x: double, y: double, srid: int>, source_file string, "
    "version bigint, load string, year int, month int")
LOADS = "version bigint, history bigint, load string, last_seq bigint, finished_at timestamp_ntz"
FILES = (
    "arquivo string, seq bigint, status string, rows_read bigint, filtered bigint, invalid bigint, quarantined bigint, "
    "duplicate bigint, inserted bigint, no_state_rows boolean, load string")
QUARANTINE = "arquivo string, linha bigint, reason string, load string"


def with_partitions(rows: DataFrame) -> DataFrame:
    """Add detection year and month, the partition columns."""
    return rows.withColumn("year", F.year("data").cast(IntegerType())).withColumn(
        "month", F.month("data").cast(IntegerType()))


def clustered(rows: DataFrame) -> DataFrame:
    """Range-partition by (year, month, cell, satellite) and sort inside partitions.

    Range partitioning samples the keys, so a busy month is split over several
    tasks instead of one; each task writes few files, each covering a narrow
    range of cells.
    """
    cell_lat = F.floor(F.col("lat") / F.lit(CELL_DEGREES))
    cell_lon = F.floor(F.col("lon") / F.lit(CELL_DEGREES))
    ranged = rows.withColumn("_cell_lat", cell_lat).withColumn("_cell_lon", cell_lon)
    order = ["year", "month", "_cell_lat", "_cell_lon", "satelite"]
    return ranged.repartitionByRange(*order).sortWithinPartitions(*order).drop("_cell_lat", "_cell_lon")


@dataclass
class Load:
    """One load in progress: its folders, and the record that makes them count."""

    table: HotspotTable
    version: int
    history: int
    name: str

    def write_rows(self, rows: DataFrame) -> None:
        """Store the rows that this load inserts."""
        out = clustered(with_partitions(rows.select(*TABLE_COLUMNS, "source_file")))
        (out.write.mode("errorifexists").partitionBy("year", "month").option("maxRecordsPerFile", 5_000_000)
         .parquet(f"{self.table.path}/data/version={self.version}/load={self.name}"))

    def rows(self) -> DataFrame:
        """What this load has stored."""
        return self.table.rows_of(self.version, [self.name])

    def write(self, side: str, records: DataFrame) -> None:
        """Store records in a side table (``_files``, ``_quarantine`` or another), read by :meth:`HotspotTable.side`."""
        records.write.mode("errorifexists").parquet(f"{self.table.path}/{side}/load={self.name}")

    def finish(self, last_seq: int) -> None:
        """Make the load visible, all at once."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        record = (self.version, self.history, self.name, last_seq, now)
        spark = self.table.spark
        spark.createDataFrame([record], LOADS).coalesce(1).write.mode("append").parquet(f"{self.table.path}/_loads")


class HotspotTable:
    """A stored detection table at ``path``. One load runs at a time; readers need no care."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def loads(self, by: str = "version") -> DataFrame:
        """Finished loads of the current version, or of the current ``history``, one row each."""
        every = read_if_written(self.spark, f"{self.path}/_loads", LOADS)
        newest = every.agg(F.max(by).alias("newest"))
        return every.join(F.broadcast(newest), F.col(by) == F.col("newest")).drop("newest")

    def exists(self) -> bool:
        """Whether any load has finished. A table may exist without holding a row."""
        return not self.loads().isEmpty()

    def start_load(self, rebuild: bool = False, correction: bool = False) -> tuple[Load, int]:
        """A new load, and the sequence number after which its files count on."""
        version, history, seq = self.loads().agg(F.max("version"), F.max("history"), F.max("last_seq")).first()
        if version is None or rebuild:
            version = history = (version or 0) + 1
            seq = 0
        elif correction:
            version += 1
        return Load(self, version, history, uuid.uuid4().hex), seq

    def rows_of(self, version: int, loads: list[str]) -> DataFrame:
        """Rows that the given loads stored, with their source file and partition columns."""
        data = f"{self.path}/data"
        paths = [f"{data}/version={version}/load={name}" for name in loads]
        if not paths:
            return self.spark.createDataFrame([], ROWS)
        return self.spark.read.schema(ROWS).option("basePath", data).parquet(*paths)

    def read(self, with_extras: bool = False) -> DataFrame:
        """All stored rows; ``with_extras`` adds the source file and the partition columns year and month."""
        # One short record per load since the last rebuild: a few a day.
        finished = self.loads().collect()
        rows = self.rows_of(finished[0].version if finished else 0, [r.load for r in finished])
        return rows.select(*TABLE_COLUMNS, "year", "month", "source_file") if with_extras else rows.select(*TABLE_COLUMNS)

    def read_period(self, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
        """Stored rows with a time from ``start`` to before ``end``; months outside are not read."""
        month = F.col("year") * 12 + F.col("month")
        last = end - _dt.timedelta(microseconds=1)
        return (self.read(with_extras=True)
                .where(month.between(start.year * 12 + start.month, last.year * 12 + last.month))
                .where((F.col("data") >= F.lit(start).cast("timestamp_ntz")) & (F.col("data") < F.lit(end).cast("timestamp_ntz")))
                .select(*TABLE_COLUMNS))

    def keys_in_months(self, months: list[tuple[int, int]]) -> DataFrame:
        """Stored keys whose (year, month) appears in ``months``; other partitions are not read."""
        wanted = [year * 12 + month for year, month in set(months)]  # bounded by the calendar span of one load
        rows = self.read(with_extras=True).where((F.col("year") * 12 + F.col("month")).isin(wanted))
        return rows.select("lat", "lon", "data")

    def side(self, name: str, schema: str) -> DataFrame:
        """Records of a side table that finished loads wrote since the last rebuild."""
        records = read_if_written(self.spark, f"{self.path}/{name}", schema)
        return records.join(F.broadcast(self.loads("history").select("load")), "load", "left_semi")

    def files(self) -> DataFrame:
        """Every file that was loaded, with its outcome and counts."""
        return self.side("_files", FILES).drop("load")

    def quarantine(self) -> DataFrame:
        """Rows that finished loads could not store, with the reason."""
        return self.side("_quarantine", QUARANTINE).drop("load")
