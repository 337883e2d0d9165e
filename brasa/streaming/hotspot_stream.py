"""Feed files as a stream: each landed file is loaded once, in arrival order.

The stream source is the landing manifest: one record per landed feed file,
appended by whatever lands the files. Each micro-batch orders its files by
(arrival time, name) and runs the ordinary load job on them; the table's own
file records decide what was already loaded, so a micro-batch replayed after a
restart inserts nothing twice. The table is the stream's state; there is no
watermark, so a detection of any age is accepted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brasa.params import AS_OF, STATE, TIME_FORMAT
from brasa.plans.hotspot_loads import annual_rebuild, load_files, stream_files
from brasa.session import use_utc
from brasa.sinks.hotspot_table import HotspotTable, Load
from brasa.sources.tables import SCHEMAS, Tables

MANIFEST_SCHEMA = SCHEMAS["focos_arquivos"]
COUNTS = "day date, municipio string, inserted bigint, load string"


def land_manifest(records: DataFrame, landing_dir: str) -> None:
    """Append landed-file records to the landing folder the stream watches."""
    records.select(*MANIFEST_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(landing_dir)


def write_daily_counts(load: Load) -> None:
    """Store what a load inserted per detection day and municipality, to appear with the load."""
    per_day = load.rows().groupBy(F.to_date("data").alias("day"), "municipio")
    load.write("_daily_counts", per_day.agg(F.count(F.lit(1)).alias("inserted")))


def daily_counts(table: HotspotTable) -> DataFrame:
    """Running counts of the rows that streams inserted, per detection day and municipality."""
    return table.side("_daily_counts", COUNTS).groupBy("day", "municipio").agg(F.sum("inserted").alias("inserted"))


def ingest_stream(spark: SparkSession, landing_dir: str, linhas: DataFrame | str, table_path: str,
                  checkpoint_dir: str, state: str = STATE, time_format: str = TIME_FORMAT,
                  files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery | None:
    """Load landed files as they arrive.

    ``linhas`` is the line table, or the path of a growing line dataset that
    is re-listed for every micro-batch. Without ``every`` the query processes
    every landed file not yet processed and stops (``availableNow``); with
    ``every`` (e.g. ``"10 minutes"``) it keeps running and is returned.
    Progress lives in ``checkpoint_dir`` and in the table; starting again after
    new files landed continues where the last run stopped.
    """
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def load_micro_batch(batch: DataFrame, batch_id: int) -> None:
        lines = spark.read.schema(SCHEMAS["focos_linhas"]).parquet(linhas) if isinstance(linhas, str) else linhas
        load_files(spark, batch, lines, table_path, stream_files(batch), state, time_format, also=write_daily_counts)

    writer = (reader.parquet(landing_dir).writeStream.foreachBatch(load_micro_batch)
              .option("checkpointLocation", checkpoint_dir))
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def ingest_feed(spark: SparkSession, folder: str, table_path: str, as_of: _dt.date = AS_OF,
                state: str = STATE) -> HotspotTable:
    """Bring the table at ``table_path`` up to date with the feed tables in ``folder``.

    A table that does not exist yet starts from the yearly archives before
    as_of's year. Then the monthly and daily files arrive as a stream, read
    from the manifest's own dataset. Call it again whenever files have landed.
    """
    use_utc(spark)
    t = Tables(spark, folder)
    table = HotspotTable(spark, table_path)
    if not table.exists():
        annual_rebuild(spark, t.focos_arquivos, t.focos_linhas, table_path, as_of, state)
    # A stream reads folders or patterns; this one matches a single file as well as a folder of parts.
    ingest_stream(spark, f"{folder}/focos_arquivos.parquet*", t.focos_linhas, table_path,
                  f"{table_path}/_stream_checkpoint", state)
    return table


def file_ledger(table: HotspotTable) -> DataFrame:
    """Monthly and daily files in the order in which they were loaded, counted from 1, with status and rows inserted."""
    recent = table.files().where(~F.col("arquivo").endswith(".zip"))
    first = recent.agg(F.min("seq").alias("first"))
    return recent.join(F.broadcast(first)).select(
        "arquivo", (F.col("seq") - F.col("first") + 1).cast("int").alias("seq"), "status", "inserted")
