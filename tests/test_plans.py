"""Physical plans: no Python evaluation, no Cartesian products, no unpartitioned windows, pushdown."""

import contextlib
import io

import pytest

from brasa.plans import case_jobs, hotspot_jobs

CASE = ["first_arrival_per_area", "first_exit_per_case", "current_status", "previous_status", "client_pick",
        "case_routing_report", "case_movement_history", "area_handoff_matrix", "case_path_variants",
        "case_watched_reentries", "area_daily_flow", "movement_log_audit"]
HOTSPOT = ["hotspot_rows_clean", "hotspot_counts_by_biome_year", "hotspot_top_municipalities_per_year",
           "hotspot_grid_density", "hotspots_within_radius", "feed_header_validate"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CASE + HOTSPOT)
def test_plan_shape(spark, sf, name):
    module = case_jobs if name in CASE else hotspot_jobs
    plan = _plan(getattr(module, name)(spark, sf))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if line.startswith("(") and line.split(")", 1)[1].strip() == "Window":
            args = next(x for x in lines[i:] if x.startswith("Arguments:"))
            # A window specification starts with its partition keys; without any it
            # starts with a sort order or the frame.
            for spec in args.split("windowspecdefinition(")[1:]:
                first = spec.split(", ")[0]
                assert not (first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first), \
                    f"window without partitioning: {args}"


def test_filters_and_columns_reach_the_scan(spark, sf):
    plan = _plan(case_jobs.first_arrival_per_area(spark, sf))
    assert "PushedFilters: [In(area_usuario_destino_id" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "fim_da_fila" not in scan and "excluido" not in scan


def test_stored_table_reads_prune_partitions(spark, sf, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from brasa.sinks.hotspot_table import HotspotTable

    hotspot_jobs.hotspots_annual_rebuild(spark, sf, table_path=str(tmp_path / "t"))
    stored = HotspotTable(spark, str(tmp_path / "t")).read(with_extras=True)
    q = stored.where((F.col("year") == 2019) & (F.col("month") == 9) & (F.col("satelite") == "GEO-16")
                     & (F.col("data") >= F.lit(dt.datetime(2019, 9, 1)).cast("timestamp_ntz")))
    plan = _plan(q)
    assert "PartitionFilters: [isnotnull(year" in plan and "EqualTo(satelite,GEO-16)" in plan
    assert q.count() == HotspotTable(spark, str(tmp_path / "t")).read(with_extras=True).where(
        "year = 2019 and month = 9 and satelite = 'GEO-16'").count()
