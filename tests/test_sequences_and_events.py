"""Skew-safe sequences, fire events and approximate aggregates against exact versions."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brasa.operators import hotspot_analytics as A
from brasa.operators.clusters import fire_events
from brasa.operators.sequences import ordered_steps


def test_ordered_steps_splits_a_hot_group(spark):
    rnd = random.Random(7)
    # One group holds most rows, as a busy case does in the hand-off log.
    rows = [("hot" if i % 10 < 8 else f"g{i % 37}", rnd.randint(0, 50), i, f"a{rnd.randint(0, 4)}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, id long, v string")
    want = {}
    for g in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for n, r in enumerate(seq, start=1):
            want[r[2]] = (n, seq[n - 2][3] if n > 1 else None)
    for parts in (3, 16, 64):
        out = ordered_steps(df, "g", [F.col("t"), F.col("id")], ["v"], partitions=parts).collect()
        assert {r.id: (r.seq, r.prev_v) for r in out} == want
        assert len(out) == len(rows)


def test_ordered_steps_drops_copies(spark):
    rows = [("c", t, i, f"a{i % 3}") for i, t in enumerate([5, 1, 3, 3, 9])]
    copies = rows + [rows[1], rows[3], rows[3]]  # verbatim repeats
    df = spark.createDataFrame(copies, "g string, t int, id long, v string")
    out = ordered_steps(df, "g", [F.col("t"), F.col("id")], ["v"], partitions=4, copies_of="id").collect()
    assert sorted((r.id, r.seq, r.prev_v) for r in out) == [
        (0, 4, "a0"), (1, 1, None), (2, 2, "a1"), (3, 3, "a2"), (4, 5, "a0")]


def _brute_events(points):
    pts = sorted(points)
    n = len(pts)
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(n):
        for j in range(i + 1, n):
            if (pts[j][0] - pts[i][0]).total_seconds() > 86400:
                break
            if abs(pts[i][1] - pts[j][1]) <= Decimal("0.01") and abs(pts[i][2] - pts[j][2]) <= Decimal("0.01"):
                parent[find(i)] = find(j)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(pts[i])
    out = set()
    for g in groups.values():
        g.sort()
        out.add((g[0][1], g[0][2], g[0][0], g[0][0], max(p[0] for p in g), len(g),
                 max(p[1] for p in g) - min(p[1] for p in g), max(p[2] for p in g) - min(p[2] for p in g)))
    return out


@pytest.mark.parametrize("seed,spread", [(3, 300), (11, 450), (29, 600)])
def test_fire_events_match_brute_force(spark, seed, spread):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 8, 1)
    pts = set()
    for i in range(600):  # dense clusters, chains and boundary distances exactly at the limits
        lat = Decimal(-12) - Decimal(rnd.randint(0, spread)) / Decimal(10000)
        lon = Decimal(-45) - Decimal(rnd.randint(0, spread)) / Decimal(10000)
        hours = rnd.choice([0, 6, 12, 24, 30, 48, 72]) if i % 2 else rnd.randint(0, 96)
        pts.add((base + dt.timedelta(hours=hours, minutes=rnd.choice([0, 0, 30])), lat, lon))
    pts |= {(base, Decimal("-13.000000"), Decimal("-46.000000")), (base + dt.timedelta(hours=24),
            Decimal("-13.010000"), Decimal("-46.010000"))}
    rows = [(p[1], p[2], p[0]) for p in pts]
    table = spark.createDataFrame(rows, "lat decimal(10,6), lon decimal(10,6), data timestamp_ntz")
    got = {tuple(r) for r in fire_events(table).collect()}
    assert got == _brute_events(pts)
    assert any(r[5] > 1 for r in got)


def test_approximations_within_bounds(spark, sf):
    from brasa.plans import case_jobs, hotspot_jobs

    est = case_jobs.area_monthly_distinct_cases_approx(spark, sf)
    live = (spark.read.parquet(f"{sf}/movimento_processo.parquet").dropDuplicates(["movimento_id"])
            .where((F.col("excluido") == 0) & F.col("data_hora").isNotNull() & F.col("area_usuario_destino_id").isNotNull()))
    exact = {(r.a, r.m): r.n for r in live.groupBy(
        F.col("area_usuario_destino_id").alias("a"), F.trunc(F.to_date("data_hora"), "month").alias("m")).agg(
        F.count_distinct("processo_id").alias("n")).collect()}
    for r in est.collect():
        n = exact[(r.area_id, r.month)]
        assert (r.approx_cases == n) if n < 100 else abs(r.approx_cases - n) <= 0.08 * n
    q = hotspot_jobs.hotspot_daily_count_quantiles_approx(spark, sf).collect()
    table = hotspot_jobs.stored_detections(spark, sf)
    daily = {}
    for r in table.where(F.col("municipio").isNotNull()).groupBy("municipio", F.to_date("data")).count().collect():
        daily.setdefault(r.municipio, []).append(r["count"])
    for r in q:
        vals = sorted(daily[r.municipio])
        assert r.days == len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            slack = max(1, int(0.01 * len(vals)))
            k = min(len(vals) - 1, max(0, int(p * len(vals)) - 1))
            assert vals[max(0, k - slack - 1)] <= v <= vals[min(len(vals) - 1, k + slack + 1)]


def test_radius_and_box_against_scan(spark, sf):
    import math

    from brasa.plans import hotspot_jobs

    table = hotspot_jobs.stored_detections(spark, sf).collect()
    got = {(r.lat, r.lon, r.data) for r in hotspot_jobs.hotspots_within_radius(spark, sf).collect()}
    want = set()
    for r in table:
        if not (dt.datetime(2025, 1, 1) <= r.data < dt.datetime(2026, 1, 1)):
            continue
        p1, p2 = math.radians(-12.5), math.radians(r.geom.y)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
            math.radians(r.geom.x + 41.7) / 2) ** 2
        if 2 * 6371.0088 * math.asin(min(1, math.sqrt(a))) <= 50:
            want.add((r.lat, r.lon, r.data))
    assert got == want
    box = {(r.lat, r.lon, r.data) for r in A.in_box_period(spark.createDataFrame(table)).collect()}
    assert box == {(r.lat, r.lon, r.data) for r in table if Decimal(-15) <= r.lat <= Decimal(-10)
                   and Decimal(-46) <= r.lon <= Decimal(-41) and dt.datetime(2024, 1, 1) <= r.data < dt.datetime(2025, 1, 1)}
