"""Analyses of stored detections and checks across feed files, against plain Python on small rows made up for the test."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from brasa.operators import feed_quality, hotspot_analytics, hotspots

D = dt.datetime
SCHEMA = ("arquivo string, linha long, grao string, periodo string, lat decimal(10,6), lon decimal(10,6), data timestamp_ntz, "
          "satelite string, pais string, estado string, municipio string, bioma string, geom struct<x:double,y:double,srid:int>")


def _row(rng, file=("f", "diario", "20250101"), line=0):
    lat, lon = Decimal(rng.randrange(-12200, -12000)) / 1000, Decimal(rng.randrange(-45100, -45000)) / 1000
    at = D(2023, 12, 30) + dt.timedelta(hours=rng.randrange(9000))
    return (file[0], line, file[1], file[2], lat, lon, at, rng.choice(["S1", "S2", "", None]), "Brasil", "BAHIA",
            rng.choice(["A", "B", "b", "É", None, *"CDEFGHIJKLM"]), rng.choice(["Cerrado", "Caatinga", None]),
            (float(lon), float(lat), 4326))


@pytest.fixture(scope="module")
def stored(spark):
    rng = random.Random(9)
    rows = [_row(rng, line=i) for i in range(1500)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4).persist()
    yield frame.collect(), frame
    frame.unpersist()


def _counts(frame, *keys):
    return Counter({tuple(r[k] for k in keys): r.detections for r in frame.collect()})


def test_counts(stored):
    rows, frame = stored
    assert _counts(hotspot_analytics.counts_by_municipality_month(frame), "municipio", "month") == Counter(
        (r.municipio, r.data.date().replace(day=1)) for r in rows)
    assert _counts(hotspot_analytics.counts_by_satellite_day(frame), "satelite", "day") == Counter(
        (r.satelite, r.data.date()) for r in rows)
    biomes = hotspot_analytics.counts_by_biome_year(frame)
    assert _counts(biomes, "bioma", "year") == Counter((r.bioma, r.data.year) for r in rows)
    years = Counter(r.data.year for r in rows)
    assert all(r.share == pytest.approx(r.detections / years[r.year]) for r in biomes.collect())


def test_grid_density(stored):
    rows, frame = stored
    cells = defaultdict(list)
    for r in rows:
        cells[math.floor(r.lat * 10), math.floor(r.lon * 10), r.data.year].append(r.data.date())
    found = {(int(r.cell_lat * 10), int(r.cell_lon * 10), r.year): (r.detections, r.days)
             for r in hotspot_analytics.grid_density(frame).collect()}
    assert found == {k: (len(days), len(set(days))) for k, days in cells.items()}


def test_ranks_and_changes(stored):
    rows, frame = stored
    counts = Counter((r.municipio, r.data.year) for r in rows)
    expected = set()
    for year in {y for _, y in counts}:
        names = sorted((-n, m) for (m, y), n in counts.items() if y == year and m is not None)
        expected |= {(year, rank, m, -n) for rank, (n, m) in enumerate(names[:10], 1)}
    assert {(r.year, r["rank"], r.municipio, r.detections)
            for r in hotspot_analytics.top_municipalities_per_year(frame).collect()} == expected
    found = {(r.municipio, r.year): (r.detections, r.prev_detections, r.change)
             for r in hotspot_analytics.year_over_year_change(frame).collect()}
    assert found == {(m, y): (n, counts[m, y - 1], n - counts[m, y - 1]) for (m, y), n in counts.items()}


def test_distinct_cells(stored):
    rows, frame = stored
    cells = defaultdict(set)
    for r in rows:
        cells[r.municipio].add((math.floor(r.lat * 100), math.floor(r.lon * 100)))
    found = {r.municipio: r for r in hotspot_analytics.distinct_cells_approx(frame).collect()}
    total = Counter(r.municipio for r in rows)
    assert {m: r.exact_rows for m, r in found.items()} == total
    for m, own in cells.items():  # exact where there are few
        assert found[m].approx_cells == len(own) if len(own) < 100 else abs(found[m].approx_cells / len(own) - 1) < 0.08


def test_conflicts(stored):
    rows, frame = stored
    crowded = frame.withColumn("lat", frame.lat.cast("int").cast("decimal(10,6)")).withColumn("lon", frame.lon.cast("int").cast("decimal(10,6)"))
    groups = defaultdict(list)
    for r in crowded.collect():
        groups[r.lat, r.lon, r.data].append(r)
    expected = {}
    for key, own in groups.items():
        if len(own) > 1:
            distinct = [len({r[c] for r in own} - {None}) for c in ("satelite", "bioma", "municipio")]
            expected[key] = (len(own), *distinct, max(distinct) > 1)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in hotspots.hotspot_duplicate_key_conflicts(crowded).collect()}
    assert found == expected and expected


@pytest.fixture(scope="module")
def files(spark):
    rng = random.Random(2)
    names = [("focos_diario_br_20240103.csv", "diario", "20240103"), ("focos_diario_br_20240103_v2.csv", "diario", "20240103"),
             ("focos_diario_br_20240105.csv", "diario", "20240105"), ("focos_mensal_br_202401.csv", "mensal", "202401")]
    pool = [_row(rng) for _ in range(30)]
    rows = []
    for name in names:
        for line in range(60):  # keys repeat within and across files, with other details
            key, other = rng.choice(pool), _row(rng)
            rows.append((name[0], line, *name[1:], *key[4:7], *(other if rng.random() < 0.3 else key)[7:]))
    return [dict(zip([c.split()[0] for c in SCHEMA.split(", ")], r)) for r in rows], spark.createDataFrame(rows, SCHEMA)


def _first(rows, *names):
    found = {}
    for r in sorted((r for r in rows if r["arquivo"] in names), key=lambda r: (r["periodo"], r["linha"])):
        found.setdefault((r["lat"], r["lon"], r["data"]), r)
    return found


def test_late_detections(files):
    rows, frame = files
    first = {"20240103": dt.date(2024, 1, 3), "20240105": dt.date(2024, 1, 5), "202401": dt.date(2024, 1, 1)}
    expected = Counter((r["arquivo"], max((first[r["periodo"]] - r["data"].date()).days, 0)) for r in rows)
    assert {(r.arquivo, r.lag_days): r["rows"] for r in feed_quality.late_detections(frame).collect()} == expected


def test_reissues(spark, files):
    rows, frame = files
    landed = spark.createDataFrame([("focos_diario_br_20240103.csv",), ("focos_diario_br_20240103_v2.csv",)], "arquivo string")
    old, new = (_first(rows, f"focos_diario_br_20240103{end}") for end in (".csv", "_v2.csv"))
    details = ("satelite", "pais", "estado", "municipio", "bioma")
    expected = {k: "removed" if k not in new else "added" if k not in old else
                "same" if all(old[k][c] == new[k][c] for c in details) else "changed" for k in {**old, **new}}
    found = feed_quality.reissued_file_diff(frame, landed).collect()
    assert {(r.lat, r.lon, r.data): r.change for r in found} == expected and {r.periodo for r in found} == {"20240103"}


def test_overlap(files):
    rows, frame = files
    daily = ("focos_diario_br_20240103.csv", "focos_diario_br_20240105.csv")
    month, days = _first(rows, "focos_mensal_br_202401.csv"), _first(rows, *daily)
    shared = month.keys() & days.keys()
    disagreeing = sum(any(month[k][c] != days[k][c] for c in ("satelite", "municipio", "bioma")) for k in shared)
    found = feed_quality.feed_overlap_check(frame.where("arquivo not like '%v2%'")).collect()
    assert [tuple(r) for r in found] == [("202401", len(month), len(days), len(shared), disagreeing)]
