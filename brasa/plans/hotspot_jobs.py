"""Hotspot jobs: each reads the landed feed tables from a folder and returns a result.

Jobs that store a table take ``table_path``; when it is omitted a new folder
under the session's shared checkpoint folder is used. Analyses read the stored
table at ``table_path``, and build it first if there is none.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators import feed_quality as C
from brasa.operators import fires_and_cases as FC
from brasa.operators import hotspot_analytics as A
from brasa.operators import hotspots as H
from brasa.operators.clusters import fire_events
from brasa.params import AS_OF, STATE, TIME_FORMAT
from brasa.plans import hotspot_loads as L
from brasa.session import fresh_work_dir, use_utc
from brasa.sinks import geojson
from brasa.sinks.hotspot_table import HotspotTable
from brasa.sources import feed
from brasa.sources.tables import Tables


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base_dir)


def _all_parsed(t: Tables) -> DataFrame:
    return feed.parse_accepted(t.focos_arquivos, t.focos_linhas)


# -- file checks ------------------------------------------------------------

def period_manifest(spark: SparkSession, base_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Feed files due by ``as_of``: by default the day on which the latest file landed."""
    if as_of is None:
        latest = _tables(spark, base_dir).focos_arquivos.agg(F.max("recebido_em").alias("at")).first().at
        as_of = AS_OF if latest is None else latest.date()
    return C.period_manifest(spark, as_of)


def pending_periods(spark: SparkSession, base_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Due periods whose file had not landed by as_of."""
    return C.pending_periods(spark, _tables(spark, base_dir).focos_arquivos, as_of)


def zip_member_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV member to read per yearly archive, or why it is skipped."""
    return feed.zip_member_resolve(_tables(spark, base_dir).focos_arquivos)


def csv_encoding_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTF-8 or Latin-1 per landed file."""
    return feed.csv_encoding_detect(_tables(spark, base_dir).focos_linhas)


def feed_header_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing required header names per file."""
    t = _tables(spark, base_dir)
    return feed.feed_header_validate(t.focos_arquivos, t.focos_linhas)


def file_load_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status per landed file."""
    t = _tables(spark, base_dir)
    return feed.file_load_status(t.focos_arquivos, t.focos_linhas).select("arquivo", "status", "data_lines")


def feed_rows_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named text fields of accepted files' data lines."""
    t = _tables(spark, base_dir)
    return feed.feed_rows_parse(t.focos_arquivos, t.focos_linhas)


def hotspot_rows_clean(spark: SparkSession, base_dir: str, state: str = STATE,
                       time_format: str = TIME_FORMAT) -> DataFrame:
    """Typed, valid rows of one state."""
    return H.hotspot_rows_clean(_all_parsed(_tables(spark, base_dir)), state, time_format)


def hotspot_quarantine(spark: SparkSession, base_dir: str, state: str = STATE,
                       time_format: str = TIME_FORMAT) -> DataFrame:
    """Valid state rows that do not fit the stored schema."""
    return H.hotspot_quarantine(_all_parsed(_tables(spark, base_dir)), state, time_format)


def point_ewkt(spark: SparkSession, base_dir: str) -> DataFrame:
    """EWKT point text of every clean row."""
    typed = H.typed_rows(_all_parsed(_tables(spark, base_dir)))
    return H.point_ewkt(H.clean_rows(typed))


def point_from_ewkt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points read back from the EWKT text of every clean row."""
    return H.points_from_ewkt(point_ewkt(spark, base_dir))


def _clean_of(spark: SparkSession, t: Tables, files: DataFrame) -> DataFrame:
    """Clean rows of ``files`` with file metadata and load rank."""
    batch = L.read_batch(spark, t.focos_arquivos, t.focos_linhas, files)
    return batch.clean()


def hotspot_dedupe_first_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per key over monthly and daily files in arrival order."""
    t = _tables(spark, base_dir)
    batch = L.read_batch(spark, t.focos_arquivos, t.focos_linhas, L.stream_files(t.focos_arquivos))
    return batch.first_rows().select("arquivo", "linha", *H.STORED_COLUMNS)


def hotspot_duplicate_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys claimed by several clean rows and whether their details differ."""
    return H.hotspot_duplicate_key_conflicts(H.clean_rows(H.typed_rows(_all_parsed(_tables(spark, base_dir)))))


def hotspot_late_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lateness in days of detections in monthly and daily files."""
    t = _tables(spark, base_dir)
    return C.late_detections(_clean_of(spark, t, L.stream_files(t.focos_arquivos)))


def reissued_file_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-issued daily files compared with their originals."""
    t = _tables(spark, base_dir)
    return C.reissued_file_diff(_clean_of(spark, t, L.stream_files(t.focos_arquivos)), t.focos_arquivos)


def feed_overlap_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of monthly and daily files on shared detections, per month."""
    t = _tables(spark, base_dir)
    files = L.one_after_another(L.exact_period_files(t.focos_arquivos, "mensal"),
                                L.exact_period_files(t.focos_arquivos, "diario"))
    return C.feed_overlap_check(_clean_of(spark, t, files))


# -- stored table loads ------------------------------------------------------

def _table_path(spark: SparkSession, table_path: str | None, label: str) -> str:
    return table_path or fresh_work_dir(spark, label)


def hotspots_annual_rebuild(spark: SparkSession, base_dir: str, table_path: str | None = None,
                            as_of: _dt.date = AS_OF, state: str = STATE) -> DataFrame:
    """Rebuild the stored table from the yearly archives."""
    t = _tables(spark, base_dir)
    path = _table_path(spark, table_path, "annual")
    return L.annual_rebuild(spark, t.focos_arquivos, t.focos_linhas, path, as_of, state)


def _after_annual(spark: SparkSession, t: Tables, path: str, files: DataFrame, as_of: _dt.date,
                  state: str) -> HotspotTable:
    """Load ``files`` into the table at ``path``, which starts from the yearly archives if there is none yet."""
    if not HotspotTable(spark, path).exists():
        L.annual_rebuild(spark, t.focos_arquivos, t.focos_linhas, path, as_of, state)
    L.load_files(spark, t.focos_arquivos, t.focos_linhas, path, files, state)
    return HotspotTable(spark, path)


def hotspots_monthly_load(spark: SparkSession, base_dir: str, table_path: str | None = None,
                          months: list[str] | None = None, as_of: _dt.date = AS_OF, state: str = STATE) -> DataFrame:
    """Add each month's file to the stored table, inserting only new keys."""
    t = _tables(spark, base_dir)
    files = L.exact_period_files(t.focos_arquivos, "mensal", months)
    return _after_annual(spark, t, _table_path(spark, table_path, "monthly"), files, as_of, state).read()


def hotspots_daily_load(spark: SparkSession, base_dir: str, table_path: str | None = None,
                        days: list[str] | None = None, as_of: _dt.date = AS_OF, state: str = STATE) -> DataFrame:
    """Add each day's file to the stored table, inserting only new keys."""
    t = _tables(spark, base_dir)
    files = L.exact_period_files(t.focos_arquivos, "diario", days)
    return _after_annual(spark, t, _table_path(spark, table_path, "daily"), files, as_of, state).read()


def hotspots_catchup_load(spark: SparkSession, base_dir: str, table_path: str | None = None,
                          as_of: _dt.date = AS_OF, state: str = STATE) -> DataFrame:
    """Add every due monthly and daily file that the stored table's ledger lacks."""
    t = _tables(spark, base_dir)
    files = L.due_files(t.focos_arquivos, as_of)
    return _after_annual(spark, t, _table_path(spark, table_path, "catchup"), files, as_of, state).read()


def hotspots_full_replay(spark: SparkSession, base_dir: str, table_path: str | None = None,
                         as_of: _dt.date = AS_OF, state: str = STATE) -> DataFrame:
    """Rebuild from annual, monthly and daily publications in period order."""
    t = _tables(spark, base_dir)
    path = _table_path(spark, table_path, "replay")
    L.load_files(spark, t.focos_arquivos, t.focos_linhas, path, L.replay_files(t.focos_arquivos, as_of), state,
                 rebuild=True)
    return HotspotTable(spark, path).read()


def insert_if_absent(spark: SparkSession, base_dir: str, table_path: str | None = None,
                     target_days: tuple[str, str] = ("20251101", "20251130"),
                     batch_file: str = "focos_mensal_br_202511.csv", as_of: _dt.date = AS_OF) -> DataFrame:
    """Rows of a monthly file whose key the table (annual plus November's days) lacks."""
    t = _tables(spark, base_dir)
    due = t.focos_arquivos.where(F.col("periodo").between(*target_days))
    table = _after_annual(spark, t, _table_path(spark, table_path, "target"), L.exact_period_files(due, "diario"), as_of, STATE)
    incoming = L.in_order(t.focos_arquivos.where(F.col("arquivo") == batch_file), F.col("arquivo"))
    return L.new_rows(L.read_batch(spark, t.focos_arquivos, t.focos_linhas, incoming), table, 0).select(*H.STORED_COLUMNS)


def hotspots_delivery_load(spark: SparkSession, base_dir: str, table_path: str | None = None,
                           as_of: _dt.date = AS_OF, state: str = STATE) -> DataFrame:
    """Add the newly delivered files to the stored table, one at a time in arrival order.

    Each file is a load of its own: it is stored whole or, if it fails, not at
    all. Files already loaded are skipped, so a rerun goes on where it stopped.
    """
    t = _tables(spark, base_dir)
    table = stored_table(spark, base_dir, table_path, as_of, state)
    L.load_files(spark, t.entrega_arquivos, t.entrega_linhas, table.path, L.stream_files(t.entrega_arquivos), state,
                 one_by_one=True)
    return table.read()


def hotspots_apply_corrections(spark: SparkSession, base_dir: str, table_path: str | None = None,
                               as_of: _dt.date = AS_OF, state: str = STATE) -> DataFrame:
    """The stored table after the delivery, with what the publisher changed or withdrew later."""
    t = _tables(spark, base_dir)
    path = _table_path(spark, table_path, "corrected")
    hotspots_delivery_load(spark, base_dir, path, as_of, state)
    L.apply_corrections(spark, t.focos_arquivos.unionByName(t.entrega_arquivos),
                        t.focos_linhas.unionByName(t.entrega_linhas), path, state)
    return HotspotTable(spark, path).read()


def clustered_hotspot_write(spark: SparkSession, base_dir: str, table_path: str | None = None,
                            as_of: _dt.date = AS_OF) -> DataFrame:
    """The annual table as written (year/month partitions, cell-sorted files), read back."""
    t = _tables(spark, base_dir)
    path = _table_path(spark, table_path, "clustered")
    L.annual_rebuild(spark, t.focos_arquivos, t.focos_linhas, path, as_of)
    return HotspotTable(spark, path).read(with_extras=True).select(*H.STORED_COLUMNS, "year", "month")


# -- analyses of the stored table ---------------------------------------------

def stored_table(spark: SparkSession, base_dir: str, table_path: str | None = None, as_of: _dt.date = AS_OF,
                 state: str = STATE) -> HotspotTable:
    """The stored table at ``table_path``.

    If there is none yet, it is built from the feed in ``base_dir``: the yearly
    archives, then all monthly and daily files as they arrived. That is one
    load, with the same rows as the rebuild and the stream after it.
    """
    t = _tables(spark, base_dir)
    table = HotspotTable(spark, _table_path(spark, table_path, "stored"))
    if not table.exists():
        files = L.one_after_another(L.annual_files(t.focos_arquivos, as_of), L.stream_files(t.focos_arquivos))
        L.load_files(spark, t.focos_arquivos, t.focos_linhas, table.path, files, state)
    return table


def stored_detections(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """All rows of :func:`stored_table`."""
    return stored_table(spark, base_dir, table_path).read()


def hotspot_counts_by_municipality_month(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    return A.counts_by_municipality_month(stored_detections(spark, base_dir, table_path))


def hotspot_counts_by_biome_year(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    return A.counts_by_biome_year(stored_detections(spark, base_dir, table_path))


def hotspot_counts_by_satellite_day(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    return A.counts_by_satellite_day(stored_detections(spark, base_dir, table_path))


def hotspots_in_box_period(spark: SparkSession, base_dir: str, table_path: str | None = None,
                           start: _dt.datetime = _dt.datetime(2024, 1, 1),
                           end: _dt.datetime = _dt.datetime(2025, 1, 1)) -> DataFrame:
    """Stored detections inside the default box; only the period's months are read."""
    return A.in_box_period(stored_table(spark, base_dir, table_path).read_period(start, end), start=start, end=end)


def hotspots_within_radius(spark: SparkSession, base_dir: str, table_path: str | None = None,
                           start: _dt.datetime = _dt.datetime(2025, 1, 1),
                           end: _dt.datetime = _dt.datetime(2026, 1, 1)) -> DataFrame:
    """Stored detections around the default centre; only the period's months are read."""
    return A.within_radius(stored_table(spark, base_dir, table_path).read_period(start, end), start=start, end=end)


def hotspot_grid_density(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    return A.grid_density(stored_detections(spark, base_dir, table_path))


def hotspot_top_municipalities_per_year(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    return A.top_municipalities_per_year(stored_detections(spark, base_dir, table_path))


def hotspot_year_over_year_change(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    return A.year_over_year_change(stored_detections(spark, base_dir, table_path))


def hotspot_distinct_cells_approx(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    return A.distinct_cells_approx(stored_detections(spark, base_dir, table_path))


def hotspot_daily_count_quantiles_approx(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    return A.daily_count_quantiles_approx(stored_detections(spark, base_dir, table_path))


def hotspot_fire_clusters(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Fire events: chains of stored detections close in place and time."""
    return fire_events(stored_detections(spark, base_dir, table_path))


def hotspot_geojson_export(spark: SparkSession, base_dir: str, table_path: str | None = None,
                           export_dir: str | None = None) -> DataFrame:
    """Write the stored detections as one GeoJSON file per month and return their features."""
    features = geojson.numbered_features(stored_detections(spark, base_dir, table_path))
    return geojson.write_months(features, export_dir or fresh_work_dir(spark, "geojson"))


def municipality_fires_and_cases(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Detections and newly opened cases per municipality and month."""
    t = _tables(spark, base_dir)
    return FC.fires_and_cases(stored_detections(spark, base_dir, table_path),
                              FC.located_cases(t.processo, t.municipio_ba, t.municipio))


def fire_event_next_case(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """For each fire event, the first case opened in its municipality afterwards."""
    t = _tables(spark, base_dir)
    stored = stored_detections(spark, base_dir, table_path)
    return FC.next_case_after(fire_events(stored), stored, FC.located_cases(t.processo, t.municipio_ba, t.municipio))


def feed_file_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after its period each feed file landed."""
    return C.feed_file_latency(_tables(spark, base_dir).focos_arquivos)
