"""Map layers: each month is one valid file, and the same rows give the same bytes."""

import datetime as dt
import json
from pathlib import Path

from brasa.sinks import geojson


def test_months_are_valid_collections(spark, tmp_path):
    names = ['A "quoted" \\ name', "tab\tand\nline\x01", " São Félix ", None, ""]
    rows = [(dt.datetime(2025, 1 + i % 3, 5, i % 24), "S-1", names[i % 5], -40.0 - i / 7, -12.5 + i * 1e-5) for i in range(60)]
    table = spark.createDataFrame(rows, "data timestamp_ntz, satelite string, municipio string, x double, y double").repartition(5)
    table = table.selectExpr("cast(y as decimal(10,6)) lat", "cast(x as decimal(10,6)) lon", "data", "satelite", "'Brasil' pais",
                             "'BAHIA' estado", "municipio", "cast(null as string) bioma",
                             "named_struct('x', x, 'y', y, 'srid', 4326) geom")
    for name in ("a", "b"):
        geojson.write_months(geojson.numbered_features(table), str(tmp_path / name))
    files = sorted((tmp_path / "a").glob("month=*/part-*"))
    again = sorted((tmp_path / "b").glob("month=*/part-*"))
    assert [f.parent.name for f in files] == ["month=2025-01-01", "month=2025-02-01", "month=2025-03-01"]
    assert [Path(f).read_bytes() for f in files] == [Path(f).read_bytes() for f in again]
    found = []
    for file in files:
        collection = json.loads(file.read_text(encoding="utf-8"))
        assert collection["type"] == "FeatureCollection"
        times = [f["properties"]["data"] for f in collection["features"]]
        assert times == sorted(times) and len(times) == 20
        found += [(f["properties"]["data"], f["properties"]["municipio"], *f["geometry"]["coordinates"]) for f in collection["features"]]
    assert sorted(found, key=repr) == sorted(((d.strftime("%Y-%m-%dT%H:%M:%SZ"), m, x, y) for d, _, m, x, y in rows), key=repr)


def test_feature_text(spark):
    row = spark.sql("""select timestamp_ntz'2025-01-31 09:05:00' data, 'a"b\\\\c' satelite, null pais, 'BAHIA' estado,
                       'é\\t' municipio, '' bioma, named_struct('x', -41.5D, 'y', -12D, 'srid', 4326) geom""")
    assert row.select(geojson.feature()).first()[0] == (
        '{"type":"Feature","geometry":{"type":"Point","coordinates":[-41.5,-12.0]},"properties":{"data":"2025-01-31T09:05:00Z",'
        '"satelite":"a\\"b\\\\c","pais":null,"estado":"BAHIA","municipio":"é\\u0009","bioma":""}}')
