"""Stored-table loads: idempotence, first-row-wins across files, versions, resume, stream = batch."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brasa.plans import hotspot_loads as L
from brasa.sinks.hotspot_table import LINE_BITS, HotspotTable
from brasa.streaming import hotspot_stream as ST
from tests.feed_builder import ANNUAL_HEADER, RECENT_HEADER, Feed, annual, recent

D = dt.datetime


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    f = Feed()
    f.add("focos_br_todos-sats_2024.zip", "anual", "2024", [
        ANNUAL_HEADER, annual("-12.0", "-45.0", "2024-03-01 10:00:00"),
        annual("-12.5", "-45.5", "2024-12-31 23:00:00")], D(2025, 1, 3), member="focos_br_todos-sats_2024.csv")
    f.add("focos_diario_br_20251101.csv", "diario", "20251101", [
        RECENT_HEADER, recent(1, "-13.0", "-44.0", "2025-11-01 08:00:00", bioma="Cerrado"),
        recent(2, "-12.5", "-45.5", "2024-12-31 23:00:00", sat="LATE"),  # already stored by the archive
        recent(3, "-13.2", "-44.2", "2025-10-20 08:00:00")], D(2025, 11, 2, 4))
    f.add("focos_diario_br_20251102.csv", "diario", "20251102", [
        RECENT_HEADER, recent(1, "-13.1", "-44.1", "2025-11-02 08:00:00")], D(2025, 11, 3, 4))
    f.add("focos_mensal_br_202511.csv", "mensal", "202511", [
        RECENT_HEADER, recent(1, "-13.0", "-44.0", "2025-11-01 08:00:00", bioma="Caatinga"),
        recent(2, "-13.3", "-44.3", "2025-11-15 08:00:00")], D(2025, 12, 2, 19))
    f.add("focos_diario_br_20251102_v2.csv", "diario", "20251102", [
        RECENT_HEADER, recent(1, "-13.1", "-44.1", "2025-11-02 08:00:00", sat="OTHER"),
        recent(2, "-13.4", "-44.4", "2025-11-02 09:00:00")], D(2025, 12, 6))
    folder = str(tmp_path_factory.mktemp("feed"))
    return f.write(spark, folder)


def _frames(spark, folder):
    from brasa.sources.tables import Tables

    t = Tables(spark, folder)
    return t.focos_arquivos, t.focos_linhas


def _rows_without_id(df):
    return sorted(tuple(r) for r in df.drop("id").collect())


def _key_rows(df):
    return sorted(tuple(r) for r in df.select("lat", "lon", "data", "satelite", "bioma").collect())


def _names(files):
    return [r.arquivo for r in files.orderBy("_rank").collect()]


def _keyed(df):
    return {(r.lat, r.lon, r.data): r for r in df.collect()}


def test_rebuild_then_increments(spark, feed_dir, tmp_path):
    arquivos, linhas = _frames(spark, feed_dir)
    path = str(tmp_path / "table")
    L.annual_rebuild(spark, arquivos, linhas, path)
    days = L.exact_period_files(arquivos, "diario")
    assert _names(days) == ["focos_diario_br_20251101.csv", "focos_diario_br_20251102.csv"]  # no re-issue
    L.load_files(spark, arquivos, linhas, path, days)
    table = HotspotTable(spark, path)
    after_days = _keyed(table.read())
    assert len(after_days) == 5
    # The archive's row keeps its satellite although a daily file repeats the key.
    late = [r for k, r in after_days.items() if k[2] == D(2024, 12, 31, 23)][0]
    assert late.satelite == "SAT-1"
    # Monthly file: the daily row of the shared key stays, with its biome.
    month = L.exact_period_files(arquivos, "mensal")
    L.load_files(spark, arquivos, linhas, path, month)
    final = _keyed(table.read())
    assert len(final) == 6
    shared = [r for k, r in final.items() if k[2] == D(2025, 11, 1, 8)][0]
    assert shared.bioma == "Cerrado"
    # Loading the same files again inserts nothing and skips them.
    assert L.load_files(spark, arquivos, linhas, path, L.one_after_another(days, month)) == 0
    assert table.read().count() == 6
    ids = [r.id for r in table.read().collect()]
    assert len(set(ids)) == len(ids)
    by_file = {r.source_file: r.id >> LINE_BITS for r in table.read(with_extras=True).collect()}
    assert by_file["focos_mensal_br_202511.csv"] > by_file["focos_diario_br_20251102.csv"] > \
        by_file["focos_br_todos-sats_2024.zip"]
    led = {r.arquivo: r for r in table.files().collect()}
    assert led["focos_diario_br_20251101.csv"].inserted == 2
    assert led["focos_diario_br_20251101.csv"].duplicate == 1


def _broken(load):
    raise RuntimeError("interrupted")


@pytest.mark.parametrize("rebuild", [True, False])
def test_failed_load_leaves_the_table_as_it_was(spark, feed_dir, tmp_path, rebuild):
    arquivos, linhas = _frames(spark, feed_dir)
    path = str(tmp_path / "table")
    before = sorted(map(tuple, L.annual_rebuild(spark, arquivos, linhas, path).collect()))
    table = HotspotTable(spark, path)
    files = L.due_files(arquivos, dt.date(2025, 12, 16))
    with pytest.raises(RuntimeError):  # all rows are written, but the load does not finish
        L.load_files(spark, arquivos, linhas, path, files, rebuild=rebuild, also=_broken)
    assert sorted(map(tuple, table.read().collect())) == before
    assert _names(table.files().withColumnRenamed("seq", "_rank")) == ["focos_br_todos-sats_2024.zip"]
    # The next run loads the same files as if nothing had happened.
    L.load_files(spark, arquivos, linhas, path, files)
    clean_path = str(tmp_path / "clean")
    L.annual_rebuild(spark, arquivos, linhas, clean_path)
    L.load_files(spark, arquivos, linhas, clean_path, files)
    assert _rows_without_id(table.read()) == _rows_without_id(HotspotTable(spark, clean_path).read())
    assert {r.arquivo: r.inserted for r in table.files().collect()}["focos_mensal_br_202511.csv"] == 1


def test_one_load_per_file(spark, feed_dir, tmp_path, monkeypatch):
    arquivos, linhas = _frames(spark, feed_dir)
    path, files = str(tmp_path / "table"), L.stream_files(arquivos)
    start = {r.id: r for r in L.annual_rebuild(spark, arquivos, linhas, path).collect()}
    table, whole = HotspotTable(spark, path), L.file_records

    def third_fails(batch, inserted, seq_base):
        if batch.status.first().arquivo.startswith("focos_mensal"):
            raise RuntimeError("interrupted")
        return whole(batch, inserted, seq_base)

    monkeypatch.setattr(L, "file_records", third_fails)
    with pytest.raises(RuntimeError):
        L.load_files(spark, arquivos, linhas, path, files, one_by_one=True)
    sources = {r.source_file for r in table.read(with_extras=True).collect()}
    assert sources == {"focos_br_todos-sats_2024.zip", "focos_diario_br_20251101.csv", "focos_diario_br_20251102.csv"}
    monkeypatch.setattr(L, "file_records", whole)
    for _ in range(2):  # goes on with the failed file; once more adds nothing
        L.load_files(spark, arquivos, linhas, path, files, one_by_one=True)
        rows = table.read().collect()
        assert _key_rows(table.read()) == _key_rows(L.replayed_table(
            spark, arquivos, linhas, L.one_after_another(L.annual_files(arquivos), files)))
        assert len({r.id for r in rows}) == len(rows) and start.items() <= {r.id: r for r in rows}.items()


def test_tables_without_rows(spark, feed_dir, tmp_path):
    arquivos, linhas = _frames(spark, feed_dir)
    # No detection in the state, no archive due, no file at all.
    assert L.annual_rebuild(spark, arquivos, linhas, str(tmp_path / "a"), state="SERGIPE").count() == 0
    assert L.annual_rebuild(spark, arquivos, linhas, str(tmp_path / "b"), as_of=dt.date(2003, 1, 1)).count() == 0
    assert L.annual_rebuild(spark, arquivos.limit(0), linhas, str(tmp_path / "c")).count() == 0
    table = HotspotTable(spark, str(tmp_path / "b"))
    assert table.exists() and table.files().count() == 0
    # Monthly files start such a table.
    L.load_files(spark, arquivos, linhas, table.path, L.exact_period_files(arquivos, "mensal"))
    assert table.read().count() == 2


def test_rebuild_replaces_rows_even_by_none(spark, feed_dir, tmp_path):
    arquivos, linhas = _frames(spark, feed_dir)
    path = str(tmp_path / "table")
    assert L.annual_rebuild(spark, arquivos, linhas, path).count() == 2
    assert L.annual_rebuild(spark, arquivos, linhas, path, state="SERGIPE").count() == 0


def test_unreadable_log_is_an_error(spark, feed_dir, tmp_path):
    arquivos, linhas = _frames(spark, feed_dir)
    path = tmp_path / "table"
    L.annual_rebuild(spark, arquivos, linhas, str(path))
    for part in (path / "_loads").glob("part-*"):
        part.write_bytes(b"damaged for this test")
    for crc in (path / "_loads").glob(".part-*"):
        crc.unlink()
    with pytest.raises(Exception, match="(?i)parquet"):
        HotspotTable(spark, str(path)).exists()


def test_periods_prune_partitions(spark, feed_dir, tmp_path):
    arquivos, linhas = _frames(spark, feed_dir)
    path = str(tmp_path / "table")
    L.load_files(spark, arquivos, linhas, path, L.replay_files(arquivos))
    table = HotspotTable(spark, path)
    for start, end in [(D(2024, 3, 1), D(2024, 12, 31, 23)), (D(2024, 12, 31, 23), D(2025, 11, 1, 8)), (D(2025, 11, 1, 8), D(2025, 11, 2))]:
        want = [r for r in table.read().collect() if start <= r.data < end]
        found = table.read_period(start, end)
        assert sorted(found.collect()) == sorted(want) and want
        months = {(r.data.year, r.data.month) for r in want}
        assert len(found.inputFiles()) >= len(months)


def test_stream_equals_batch_across_restart(spark, feed_dir, tmp_path):
    arquivos, linhas = _frames(spark, feed_dir)
    path = str(tmp_path / "table")
    L.annual_rebuild(spark, arquivos, linhas, path)
    arrivals = sorted(arquivos.where(F.col("grao") != "anual").collect(), key=lambda r: (r.recebido_em, r.arquivo))
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    for part in (arrivals[:2], arrivals[2:]):  # stop after two files, then restart
        ST.land_manifest(spark.createDataFrame(part, ST.MANIFEST_SCHEMA), landing)
        ST.ingest_stream(spark, landing, linhas, path, ckpt)
    # A file landing again under a name already processed is ignored.
    ST.land_manifest(spark.createDataFrame(arrivals[:1], ST.MANIFEST_SCHEMA), landing)
    ST.ingest_stream(spark, landing, linhas, path, ckpt)
    streamed = HotspotTable(spark, path).read()
    batch = L.replayed_table(spark, arquivos, linhas,
                             L.one_after_another(L.annual_files(arquivos), L.stream_files(arquivos)))
    assert _key_rows(streamed) == _key_rows(batch)
    ledger = ST.file_ledger(HotspotTable(spark, path)).collect()
    assert len({r.arquivo for r in ledger}) == len(ledger)
    assert os.path.isdir(landing)


def test_stream_daily_counts_survive_restart(spark, feed_dir, tmp_path):
    arquivos, linhas = _frames(spark, feed_dir)
    path = str(tmp_path / "table")
    L.annual_rebuild(spark, arquivos, linhas, path)
    arrivals = sorted(arquivos.where(F.col("grao") != "anual").collect(), key=lambda r: (r.recebido_em, r.arquivo))
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    for part in (arrivals[:1], arrivals[1:3], arrivals[3:]):
        ST.land_manifest(spark.createDataFrame(part, ST.MANIFEST_SCHEMA), landing)
        ST.ingest_stream(spark, landing, linhas, path, ckpt)
    table = HotspotTable(spark, path)
    streamed_files = [r.arquivo for r in arrivals]
    # A replayed file counts once.
    L.load_files(spark, arquivos, linhas, path, L.stream_files(arquivos), also=ST.write_daily_counts)
    counts = {(r.day, r.municipio): r.inserted for r in ST.daily_counts(table).collect()}
    rows = table.read(with_extras=True).where(F.col("source_file").isin(streamed_files))
    want = {(r.day, r.municipio): r["count"] for r in rows.groupBy(F.to_date("data").alias("day"), "municipio").count().collect()}
    assert counts == want and sum(counts.values()) == 5


def test_corrections_follow_the_last_file(spark, feed_dir, tmp_path):
    arquivos, linhas = _frames(spark, feed_dir)
    path = str(tmp_path / "table")
    L.load_files(spark, arquivos, linhas, path, L.one_after_another(L.annual_files(arquivos), L.stream_files(arquivos)))
    table = HotspotTable(spark, path)
    before = {r.id: r for r in table.read().collect()}
    for _ in range(2):  # the second run changes nothing
        L.apply_corrections(spark, arquivos, linhas, path)
        after = {r.id: r for r in table.read().collect()}
        times = {r.data: (r.satelite, r.bioma) for r in after.values()}
        assert after.keys() == before.keys()
        assert times[D(2025, 11, 1, 8)] == ("SAT-1", "Caatinga")  # the monthly file landed later
        assert times[D(2025, 11, 2, 8)] == ("OTHER", "Cerrado")  # from the re-issue
        assert times[D(2024, 12, 31, 23)] == ("LATE", "Cerrado")
    assert table.files().count() == 5
    # No file of the feed is loaded anew.
    assert L.load_files(spark, arquivos, linhas, path, L.stream_files(arquivos)) == 0


def test_withdrawn_rows_leave_the_table(spark, tmp_path):
    f = Feed()
    f.add("focos_diario_br_20251105_v2.csv", "diario", "20251105", [
        RECENT_HEADER, recent(1, "-13.0", "-44.0", "2025-11-05 08:00:00", state="SERGIPE")], D(2025, 11, 6))
    f.add("focos_diario_br_20251105.csv", "diario", "20251105", [
        RECENT_HEADER, recent(1, "-13.0", "-44.0", "2025-11-05 08:00:00"),
        recent(2, "-13.1", "-44.1", "2025-11-05 08:00:00", sat="FIRST")], D(2025, 11, 7))
    f.add("focos_mensal_br_202511.csv", "mensal", "202511", [
        RECENT_HEADER, recent(1, "-13.1", "-44.1", "2025-11-05 08:00:00", sat="LAST"),
        recent(2, "-13.1", "-44.1", "2025-11-05 08:00:00", sat="REPEAT")], D(2025, 12, 1))
    arquivos, linhas = f.frames(spark)
    path = str(tmp_path / "table")
    L.load_files(spark, arquivos, linhas, path, L.stream_files(arquivos))
    assert HotspotTable(spark, path).read().count() == 2
    L.apply_corrections(spark, arquivos, linhas, path)
    assert [r.satelite for r in HotspotTable(spark, path).read().collect()] == ["LAST"]
