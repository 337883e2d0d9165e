"""Loading feed files into the stored detection table.

Every load, from a full rebuild to one day's file, is the same job: take the
chosen files in load order, parse and clean their lines, keep the first row
per rounded key in (file order, line) order, drop keys the table already
holds, and store the rest. Because stored rows never change, applying files
one after another equals applying them together with a global file order, so
each job covers all its files in one pass: one aggregation on the key and one
anti join against the stored keys of the touched months.

The chosen files are a small table (arquivo, _rank) with one row per file,
joined to the lines; nothing about them is held on the driver. Ids are ``(load
sequence << 40) | line``: unique, growing from one load to the next, and
computed per row with no global sort.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.functions.periods import period_end, publication_name
from brasa.operators.hotspots import KEY, STORED_COLUMNS, clean_rows, first_per_key, flag_rows, quarantine_rows
from brasa.params import AS_OF, STATE, TIME_FORMAT
from brasa.session import fresh_work_dir, use_utc
from brasa.sinks.hotspot_table import LINE_BITS, HotspotTable, Load
from brasa.sources.feed import accepted_files, file_load_status, parse_lines

# -- which files, in which order --------------------------------------------

def published(arquivos: DataFrame) -> DataFrame:
    """Files named exactly as their period's publication, which leaves out re-issues."""
    return arquivos.where(F.col("arquivo") == publication_name(F.col("grao"), F.col("periodo")))


def _recent(arquivos: DataFrame) -> DataFrame:
    return arquivos.where(F.col("grao").isin("mensal", "diario"))


def in_order(arquivos: DataFrame, *order: Column) -> DataFrame:
    """``(arquivo, _rank)``: the files numbered from 1."""
    # One short row per landed file, a few a day.
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return arquivos.select("arquivo", rank.alias("_rank"))


def annual_files(arquivos: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Yearly archives of years before as_of's year, by period."""
    due = arquivos.where((F.col("grao") == "anual") & (F.col("periodo").cast("int") < as_of.year))
    return in_order(due, F.col("periodo"), F.col("arquivo"))


def exact_period_files(arquivos: DataFrame, grain: str, periods: list[str] | None = None) -> DataFrame:
    """Files of a grain (no re-issues), by period."""
    files = published(arquivos).where(F.col("grao") == grain)
    return in_order(files if periods is None else files.where(F.col("periodo").isin(periods)), F.col("periodo"))


def stream_files(arquivos: DataFrame) -> DataFrame:
    """Monthly and daily files, re-issues included, in arrival order."""
    return in_order(_recent(arquivos), F.col("recebido_em"), F.col("arquivo"))


def due_files(arquivos: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Monthly and daily publications whose period ended and that landed before as_of, in arrival order."""
    day = F.lit(as_of)
    due = (period_end(F.col("grao"), F.col("periodo")) <= day) & (F.col("recebido_em") < day.cast("timestamp_ntz"))
    return stream_files(published(arquivos).where(due))


def replay_files(arquivos: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Annual, then monthly, then daily publications, each by period, ended by as_of."""
    ended = period_end(F.col("grao"), F.col("periodo")) <= F.lit(as_of)
    grain = F.array_position(F.array(*map(F.lit, ("anual", "mensal", "diario"))), F.col("grao"))
    return in_order(published(arquivos).where(ended), grain, F.col("periodo"))


def one_after_another(first: DataFrame, then: DataFrame) -> DataFrame:
    """The files of ``first``, followed by those of ``then``."""
    last = first.agg(F.coalesce(F.max("_rank"), F.lit(0)).alias("_last"))
    return first.unionByName(then.join(F.broadcast(last)).select("arquivo", (F.col("_rank") + F.col("_last")).alias("_rank")))


# -- reading files ------------------------------------------------------------

@dataclass
class Batch:
    """Parsed and flagged lines of an ordered set of files."""

    status: DataFrame  # one row per file, with its rank
    flagged: DataFrame  # typed data lines of accepted files; well-formed ones of other states are left out

    def months(self) -> list[tuple[int, int]]:
        """(year, month) of the clean rows: the table partitions this load touches."""
        rows = self.clean().select(F.year("data").alias("y"), F.month("data").alias("m")).distinct().collect()
        return [(r.y, r.m) for r in rows]  # bounded by the calendar span of the files

    def clean(self) -> DataFrame:
        return clean_rows(self.flagged)

    def quarantined(self) -> DataFrame:
        return quarantine_rows(self.flagged)

    def first_rows(self) -> DataFrame:
        """First clean row per key in (file order, line) order."""
        keep = [*STORED_COLUMNS, "arquivo", "linha", "_rank"]
        return first_per_key(self.clean(), [F.col("_rank"), F.col("linha")], keep)


def lines_of(linhas: DataFrame, files: DataFrame) -> DataFrame:
    """Lines from the first to the last name in ``files``, so that a scan sorted or split by file skips the others."""
    names = files.agg(F.min("arquivo"), F.max("arquivo")).first()
    return linhas.where(F.col("arquivo").between(*names)) if names[0] is not None else linhas.limit(0)


def read_batch(spark: SparkSession, arquivos: DataFrame, linhas: DataFrame, files: DataFrame,
               state: str = STATE, time_format: str = TIME_FORMAT) -> Batch:
    """Status, parsed lines and flags of ``files`` (arquivo, _rank)."""
    use_utc(spark)
    # The statuses need a pass over all lines; they are written, so that the second pass does not repeat it.
    path = fresh_work_dir(spark, "files")
    lines = lines_of(linhas, files)
    file_load_status(arquivos.join(F.broadcast(files), "arquivo"), lines).join(files, "arquivo").write.parquet(path)
    status = spark.read.parquet(path)
    parsed = parse_lines(lines, accepted_files(arquivos, lines, status).join(status.select("arquivo", "_rank"), "arquivo"))
    flagged = flag_rows(parsed, state, time_format)
    return Batch(status, flagged.where(F.col("_in_state") | ~F.col("_fields_ok")))


# -- storing ------------------------------------------------------------------

def new_rows(batch: Batch, table: HotspotTable | None, seq_base: int) -> DataFrame:
    """First rows whose key the table lacks, with ids and their source file."""
    firsts = batch.first_rows()
    if table is not None:
        firsts = firsts.join(table.keys_in_months(batch.months()), KEY, "left_anti")
    ident = F.shiftleft(F.lit(seq_base) + F.col("_rank"), LINE_BITS).bitwiseOR(F.col("linha"))
    return firsts.withColumn("id", ident).withColumn("source_file", F.col("arquivo"))


def file_records(batch: Batch, inserted: DataFrame, seq_base: int) -> DataFrame:
    """Per file: its load number, status, and what became of its data lines.

    They are filtered (of another state), invalid, quarantined, duplicate or
    inserted; ``inserted`` holds the stored rows.
    """
    state_row = F.col("_fields_ok") & F.col("_in_state")
    seen = batch.flagged.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("seen"), F.count_if(state_row).alias("state_rows"),
        F.count_if(~F.col("_fields_ok") | ~F.col("_valid")).alias("invalid"),
        F.count_if(F.col("_valid") & F.col("reason").isNotNull()).alias("quarantined"))
    stored = inserted.groupBy(F.col("source_file").alias("arquivo")).agg(F.count(F.lit(1)).alias("inserted"))
    accepted = F.col("status") == "accepted"
    joined = batch.status.join(seen, "arquivo", "left").join(stored, "arquivo", "left").fillna(0)
    return joined.select(
        "arquivo", (F.lit(seq_base) + F.col("_rank")).alias("seq"), "status", F.col("data_lines").alias("rows_read"),
        F.when(accepted, F.col("data_lines") - F.col("seen")).otherwise(0).alias("filtered"), "invalid", "quarantined",
        (F.col("seen") - F.col("invalid") - F.col("quarantined") - F.col("inserted")).alias("duplicate"), "inserted",
        F.when(accepted, F.col("state_rows") == 0).alias("no_state_rows"))


def store(batch: Batch, table: HotspotTable, rebuild: bool = False, also: Callable[[Load], None] | None = None) -> None:
    """One load: insert the first row of every new key of ``batch``, and record its files.

    Rows, records and what ``also`` writes appear together when the load
    finishes; after a failure the table is as before.
    """
    load, seq_base = table.start_load(rebuild)
    load.write_rows(new_rows(batch, None if rebuild else table, seq_base))
    load.write("_files", file_records(batch, load.rows(), seq_base))
    load.write("_quarantine", batch.quarantined().select("arquivo", "linha", "reason"))
    if also is not None:
        also(load)
    load.finish(seq_base + (batch.status.agg(F.max("_rank")).first()[0] or 0))


def load_files(spark: SparkSession, arquivos: DataFrame, linhas: DataFrame, table_path: str, files: DataFrame,
               state: str = STATE, time_format: str = TIME_FORMAT, rebuild: bool = False, one_by_one: bool = False,
               also: Callable[[Load], None] | None = None) -> int:
    """Load ``files`` (arquivo, _rank) into the table, in order; returns how many were loaded.

    Files the table has already loaded are skipped, so a rerun inserts nothing
    twice. With ``rebuild`` they replace the table, even if they hold no row.

    All files form one load, or with ``one_by_one`` each its own: readers then
    see the table after every file, and when one fails, those before it stay.
    The rows are the same.
    """
    table = HotspotTable(spark, table_path)
    if not rebuild:
        files = files.join(table.files().select("arquivo"), "arquivo", "left_anti")
    count = files.count()
    if not count and not rebuild and table.exists():
        return 0
    batch = read_batch(spark, arquivos, linhas, files, state, time_format)
    # Used by the months, the range partitioning's sample, the write and the counts.
    batch.flagged = batch.flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if one_by_one:
            # One short name per new file; each starts a job.
            for row in batch.status.orderBy("_rank").select("arquivo").collect():
                own = F.col("arquivo") == row.arquivo
                one = F.lit(1).cast("long")
                store(Batch(batch.status.where(own).withColumn("_rank", one),
                            batch.flagged.where(own).withColumn("_rank", one)), table, also=also)
        else:
            store(batch, table, rebuild, also)
    finally:
        batch.flagged.unpersist()
    return count


def apply_corrections(spark: SparkSession, arquivos: DataFrame, linhas: DataFrame, table_path: str,
                      state: str = STATE, time_format: str = TIME_FORMAT) -> None:
    """Bring stored rows in line with the last file that holds their key, among all files loaded so far.

    The original of a re-issued day is withdrawn: its rows count no longer, and
    keys that no other file holds leave the table. Remaining rows keep their
    ids, and no key is new. The corrected rows replace the table at once; a
    rerun gives the same ones.
    """
    table = HotspotTable(spark, table_path)
    loaded = table.files().where("status = 'accepted'").select("arquivo")
    landed = arquivos.join(loaded, "arquivo", "left_semi")
    batch = read_batch(spark, landed, linhas, in_order(landed, F.col("recebido_em"), F.col("arquivo")), state, time_format)
    reissued = F.regexp_extract("arquivo", r"^(focos_diario_br_\d{8})_v2\.csv$", 1)
    withdrawn = batch.status.select(F.concat(reissued, F.lit(".csv")).alias("arquivo"))  # one row per file
    rows = batch.clean().join(F.broadcast(withdrawn), "arquivo", "left_anti")
    details = [F.col(c) for c in STORED_COLUMNS if c not in KEY]
    newest = rows.groupBy(*KEY).agg(F.max(F.struct("_rank", (-F.col("linha")).alias("line"), "arquivo", *details)).alias("m"))
    load, seq = table.start_load(correction=True)
    load.write_rows(table.read().select("id", *KEY).join(newest, KEY)
                    .select("id", *KEY, "m.*").withColumnRenamed("arquivo", "source_file"))
    load.finish(seq)


def annual_rebuild(spark: SparkSession, arquivos: DataFrame, linhas: DataFrame, table_path: str,
                   as_of: _dt.date = AS_OF, state: str = STATE, time_format: str = TIME_FORMAT) -> DataFrame:
    """Rebuild the table from the yearly archives before as_of's year."""
    load_files(spark, arquivos, linhas, table_path, annual_files(arquivos, as_of), state, time_format, rebuild=True)
    return HotspotTable(spark, table_path).read()


def replayed_table(spark: SparkSession, arquivos: DataFrame, linhas: DataFrame, files: DataFrame,
                   state: str = STATE, time_format: str = TIME_FORMAT) -> DataFrame:
    """The table that loading ``files`` in order into an empty table produces, without writing it.

    Equal, row for row, to applying the loads one by one.
    """
    batch = read_batch(spark, arquivos, linhas, files, state, time_format)
    return new_rows(batch, None, 0).select("id", *STORED_COLUMNS, "source_file")
