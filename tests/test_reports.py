"""Report export, retention, incremental refresh and lenient id comparison."""

import datetime as dt
from pathlib import Path

import pytest

from brasa.operators import routing
from brasa.plans import case_jobs, report_jobs
from brasa.sinks import report_csv
from brasa.sources.tables import SCHEMAS


def test_snapshot_retention_defaults(spark, sf, tmp_path):
    out = report_jobs.snapshot_retention(spark, sf, export_dir=str(tmp_path / "exports"))
    assert [r.snapshot for r in out.collect()] == ["20251216_000003"]
    assert [p.name for p in (tmp_path / "exports").glob("snapshot=*")] == ["snapshot=20251216_000003"]


def test_retention_leaves_folders_of_other_runs(spark, tmp_path):
    export = str(tmp_path)
    records = spark.createDataFrame([(0, "a;b")], "position long, record string")
    old = report_csv.write_snapshot(records, export, dt.datetime(2025, 1, 2))
    assert report_csv.retain_snapshots(spark, export, dt.datetime(2025, 1, 3)) == [old]
    assert report_csv.live_snapshots(spark, export).count() == 0
    assert (tmp_path / f"snapshot={old}").exists()


def test_run_crossing_midnight_keeps_its_snapshot(spark, sf, tmp_path):
    export = str(tmp_path / "exports")
    run = dt.datetime(2025, 12, 15, 23, 59, 59)
    name = report_jobs.report_run(spark, sf, export, run)
    assert {r.snapshot for r in report_csv.live_snapshots(spark, export).collect()} == {name}


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # A made-up case whose description holds the separator, quotes, a newline and edge spaces.
    report = spark.createDataFrame([("000000000007", ' a;b "c"\nd ', dt.datetime(2025, 1, 2, 3, 4, 5))],
                                   "case_id string, description string, opened_at timestamp_ntz")
    for name, _ in routing.REPORT_COLUMNS:
        if name not in report.columns:
            report = report.withColumn(name, report["case_id"].cast("string").substr(0, 0).cast("string"))
    report = report.select(*[n for n, _ in routing.REPORT_COLUMNS])
    export = str(tmp_path / "exports")
    name = report_csv.export_snapshot(report, export, dt.datetime(2025, 1, 2))
    back = report_csv.read_snapshot(spark, export, name).collect()
    assert back[0]["Fato Gerador"] == ' a;b "c"\nd '
    assert back[0]["Data de Formação"] == "2025-01-02 03:04:05"
    assert len(back) == 1
    files = sorted((tmp_path / "exports").glob("snapshot=*/part-*"))
    header, record = b"".join(p.read_bytes() for p in files).decode().split("\n", 1)
    assert header == ";".join(label for _, label in routing.REPORT_COLUMNS)
    assert record == '000000000007;;;;;" a;b ""c""\nd ";2025-01-02 03:04:05' + ";" * 18 + "\n"


def test_snapshot_is_written_without_a_stored_copy(spark, sf, tmp_path):
    report = case_jobs.case_routing_report(spark, sf)
    stored = Path(spark.conf.get("spark.checkpoint.dir"))
    before = {p for p in stored.rglob("*") if "rdd-" in p.name}
    name = report_csv.export_snapshot(report, str(tmp_path), dt.datetime(2025, 1, 2))
    assert {p for p in stored.rglob("*") if "rdd-" in p.name} <= before
    written = b"".join(p.read_bytes() for p in sorted(tmp_path.glob(f"snapshot={name}/part-*"))).decode()
    records = report_csv.csv_records(report).orderBy("position").collect()
    assert written == "".join(r.record + "\n" for r in records)


def test_csv_export_numbers_its_records_in_order(spark, sf, tmp_path):
    run = dt.datetime(2025, 1, 31, 9, 5)
    out = report_jobs.report_csv_export(spark, sf, str(tmp_path), run).orderBy("position").collect()
    assert [r.position for r in out] == list(range(case_jobs.case_routing_report(spark, sf).count() + 1))
    rows = [(r.record.split(";", 1)[0], r.record) for r in out[1:]]
    assert rows == sorted(rows)
    files = sorted(tmp_path.glob("snapshot=20250131_090500/part-*"))
    assert b"".join(p.read_bytes() for p in files).decode() == "".join(r.record + "\n" for r in out)


def test_csv_times_show_six_digits_only_with_a_fraction(spark):
    times = [dt.datetime(2025, 1, 31, 9, 5), dt.datetime(2025, 1, 31, 9, 5, 0, 500000), None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp_ntz")
    out = rows.select("i", report_csv._field(rows["t"], "timestamp_ntz").alias("text")).orderBy("i").collect()
    assert [r.text for r in out] == ["2025-01-31 09:05:00", "2025-01-31 09:05:00.500000", ""]


def test_refresh_resumes_after_data_was_written_without_state(spark, sf, tmp_path, monkeypatch):
    from brasa.sources.tables import Tables

    tables, store = Tables(spark, sf), report_jobs.StoredReport(spark, str(tmp_path / "store"))
    with monkeypatch.context() as m:
        m.setattr(store, "state", lambda: (0, None))
        report = case_jobs.case_routing_report(spark, sf)
        # Stops once the data is stored, before anything refers to it.
        m.setattr(spark, "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.write(report, None, 1)
    assert report_jobs.refresh_report(spark, tables, tables.movimento_processo, store)
    assert store.read().count() == case_jobs.case_routing_report(spark, sf).count()


def test_incremental_refresh_equals_full_report(spark, sf, tmp_path):
    stored = report_jobs.case_report_incremental_refresh(spark, sf, store_path=str(tmp_path / "store"))
    full = case_jobs.case_routing_report(spark, sf)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    # A rerun with no new movements changes nothing.
    from brasa.sources.tables import Tables

    store = report_jobs.StoredReport(spark, str(tmp_path / "store"))
    before = store.state()
    assert not report_jobs.refresh_report(spark, Tables(spark, sf), Tables(spark, sf).movimento_processo, store)
    assert store.state() == before


def test_lenient_collation(spark):
    # Made-up hand-offs: a padded destination code and ids differing in case and trailing spaces.
    rows = [
        (1, "abc", dt.datetime(2025, 1, 1), "0001", "0054 ", 1, 10, 1, 0, 0),
        (2, "ABC  ", dt.datetime(2025, 1, 2), "0001", "0199", 1, 11, 1, 0, 0),
        (3, " abc", dt.datetime(2025, 1, 1), "0001", "0054", 1, 12, 1, 0, 0),
    ]
    mov = spark.createDataFrame(rows, SCHEMAS["movimento_processo"])
    out = sorted(tuple(r) for r in routing.arrivals_lenient_collation(mov).collect())
    assert out == [(" abc", "0054", 12, dt.datetime(2025, 1, 1), 3), ("abc", "0054", 10, dt.datetime(2025, 1, 1), 1)]
    strict = routing.first_arrival_per_case(mov).collect()
    assert {r.processo_id for r in strict} == {" abc", "ABC  "}


def test_pending_periods_defaults_and_january(spark, sf):
    from brasa.operators.feed_quality import period_manifest
    from brasa.plans import hotspot_jobs

    got = {(r.grao, r.periodo) for r in hotspot_jobs.pending_periods(spark, sf).collect()}
    assert got == {("diario", "20251214"), ("diario", "20251215")}
    jan = period_manifest(spark, dt.date(2025, 1, 1)).collect()
    assert {r.grao for r in jan} == {"anual"} and len(jan) == 22


def test_period_manifest_counts_periods_before_the_day(spark, sf):
    from brasa.plans.hotspot_jobs import period_manifest

    def counts(day):
        return {r.grao: r["count"] for r in period_manifest(spark, sf, day).groupBy("grao").count().collect()}

    assert counts(dt.date(2025, 12, 16)) == {"anual": 22, "mensal": 11, "diario": 15}
    assert counts(dt.date(2004, 1, 2)) == {"anual": 1, "diario": 1}
    assert counts(dt.date(2003, 1, 1)) == {}


def test_feed_file_latency(spark, sf):
    from brasa.plans import hotspot_jobs

    rows = {r.arquivo: r for r in hotspot_jobs.feed_file_latency(spark, sf).collect()}
    late = rows["focos_diario_br_20251206.csv"]  # landed on the 15th for the 6th
    assert late.period_end == dt.datetime(2025, 12, 7) and 8 * 24 < late.hours_late < 9 * 24
    assert rows["focos_diario_br_20251203_v2.csv"].reissue and not rows["focos_diario_br_20251203.csv"].reissue
    assert rows["focos_br_todos-sats_2024.zip"].period_end == dt.datetime(2025, 1, 1)
