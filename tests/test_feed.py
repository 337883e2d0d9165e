"""Feed files: status, encodings, headers, parsing, cleaning and quarantine on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest

from brasa.operators import hotspots as H
from brasa.sources import feed
from tests.feed_builder import ANNUAL_HEADER, RECENT_HEADER, Feed, annual, recent

T0 = dt.datetime(2025, 1, 5, 10, 0)


@pytest.fixture(scope="module")
def frames(spark):
    f = Feed()
    # A yearly archive whose member sits in a folder, written in Latin-1.
    f.add("focos_br_todos-sats_2023.zip", "anual", "2023", [
        ANNUAL_HEADER,
        annual("-12.1234561", "-45.0", "2023-05-01 10:00:00"),
        annual("-12.1234564", "-45.0", "2023-05-01 10:00:00", sat="SAT-2"),  # same rounded key
        annual("-12.5", "-45.5", "2023-05-02 10:00:00", state="Bahia"),
        annual("-12.5", "-45.5", "2023-05-02 10:00:00", state="BAHIA "),
        annual("-12.5", "-45.5", "2023-05-02 10:00:00", state=""),
        annual("", "-45.5", "2023-05-02 10:00:00"),
        annual("-12.5", "", "2023-05-02 10:00:00"),
        annual("-12.5", "-45.5", "n/d"),
        annual("-12.5", "-45.5", "2024-02-30 10:00:00"),
        annual("NaN", "-45.5", "2023-05-02 10:00:00"),
        annual("NA", "-45.5", "2023-05-02 10:00:00"),
        annual("-12.6", "-45.6", "2023-05-03 10:00:00", sat="S" * 31),
        annual("-12.6", "-45.6", "2023-05-03 11:00:00", municipio="M" * 101),
        annual("-12345.6", "-45.6", "2023-05-03 12:00:00"),
        annual("-12.7", "-45.7", "2023-05-03 13:00:00") + ",extra",
    ], T0, member="tmp/focos_br_todos-sats_2023.csv", encoding="latin-1")
    f.add("focos_br_todos-sats_2022.zip", "anual", "2022", [ANNUAL_HEADER], T0, member="other.txt")
    f.add("focos_br_todos-sats_2021.zip", "anual", "2021", [], T0, member=None)
    # Same municipality in UTF-8, columns in another order, one quoted field.
    f.add("focos_diario_br_20250101.csv", "diario", "20250101", [
        "bioma,estado,municipio,pais,satelite,data_hora_gmt,lon,lat,foco_id",
        'Cerrado,BAHIA,SÃO DESIDÉRIO,Brasil,SAT-1,2025-01-01 08:00:00,-45.0,-12.0,a',
        '"Mata ""Atlântica"", sul",BAHIA,SÃO DESIDÉRIO,Brasil,SAT-1,2025-01-01 09:00:00,-45.1,-12.1,b',
    ], T0)
    # A daily file lacking the time column is rejected as a whole.
    f.add("focos_diario_br_20250102.csv", "diario", "20250102", [
        "foco_id,lat,lon,satelite,pais,estado,municipio,bioma", "x,-12,-45,S,Brasil,BAHIA,M,B"], T0)
    # A file with no row for the state.
    f.add("focos_diario_br_20250103.csv", "diario", "20250103", [
        RECENT_HEADER, recent(1, "-5.0", "-40.0", "2025-01-03 08:00:00", state="PIAUÍ")], T0)
    return f.frames(spark)


def _rows(df, key):
    return {key(r): r for r in df.collect()}


def test_file_status(frames):
    arquivos, linhas = frames
    st = _rows(feed.file_load_status(arquivos, linhas), lambda r: r.arquivo)
    assert st["focos_br_todos-sats_2023.zip"].status == "accepted"
    assert st["focos_br_todos-sats_2022.zip"].status == "no_member"
    assert st["focos_br_todos-sats_2021.zip"].status == "corrupt"
    assert st["focos_diario_br_20250101.csv"].status == "accepted"
    assert st["focos_diario_br_20250102.csv"].status == "missing_columns"
    assert st["focos_diario_br_20250103.csv"].status == "accepted"
    assert st["focos_br_todos-sats_2023.zip"].data_lines == 15
    assert st["focos_br_todos-sats_2021.zip"].data_lines == 0


def test_header_missing_names(frames):
    arquivos, linhas = frames
    v = _rows(feed.feed_header_validate(arquivos, linhas), lambda r: r.arquivo)
    assert v["focos_diario_br_20250102.csv"].missing == ["data_hora_gmt"]
    assert v["focos_diario_br_20250101.csv"].missing == []


def test_encodings_give_same_text(frames):
    arquivos, linhas = frames
    enc = _rows(feed.csv_encoding_detect(linhas), lambda r: r.arquivo)
    assert enc["focos_br_todos-sats_2023.zip"].encoding == "latin-1"
    assert enc["focos_diario_br_20250101.csv"].encoding == "utf-8"
    names = {r.municipio for r in feed.feed_rows_parse(arquivos, linhas).collect() if r.estado == "BAHIA"}
    assert "SÃO DESIDÉRIO" in names and all("�" not in (n or "") for n in names)


def test_parse_by_name_and_quotes(frames):
    arquivos, linhas = frames
    rows = _rows(feed.feed_rows_parse(arquivos, linhas), lambda r: (r.arquivo, r.linha))
    r = rows[("focos_diario_br_20250101.csv", 2)]
    assert (r.lat_text, r.lon_text, r.data_text) == ("-12.0", "-45.0", "2025-01-01 08:00:00")
    assert rows[("focos_diario_br_20250101.csv", 3)].bioma == 'Mata "Atlântica", sul'
    # The line with an extra field is dropped; NaN and NA read as missing.
    assert ("focos_br_todos-sats_2023.zip", 16) not in rows
    assert rows[("focos_br_todos-sats_2023.zip", 11)].lat_text is None
    assert rows[("focos_br_todos-sats_2023.zip", 12)].lat_text is None


def test_clean_and_quarantine(frames):
    arquivos, linhas = frames
    parsed = feed.parse_lines(linhas, feed.accepted_files(arquivos, linhas))
    clean = _rows(H.hotspot_rows_clean(parsed), lambda r: (r.arquivo, r.linha))
    quarantine = _rows(H.hotspot_quarantine(parsed), lambda r: (r.arquivo, r.linha))
    annual_lines = {k[1] for k in clean if k[0] == "focos_br_todos-sats_2023.zip"}
    assert annual_lines == {2, 3}  # state spelled otherwise, missing or invalid values all dropped
    first = clean[("focos_br_todos-sats_2023.zip", 2)]
    assert first.lat == Decimal("-12.123456") and first.geom.y == -12.1234561 and first.geom.srid == 4326
    assert {k[1]: v.reason for k, v in quarantine.items()} == {13: "satelite", 14: "municipio", 15: "lat"}
    assert not set(clean) & set(quarantine)


def test_first_row_wins(frames):
    arquivos, linhas = frames
    parsed = feed.parse_lines(linhas, feed.accepted_files(arquivos, linhas))
    import pyspark.sql.functions as F

    clean = H.clean_rows(H.typed_rows(parsed))
    firsts = H.first_per_key(clean.repartition(7), [F.col("linha")], [*H.STORED_COLUMNS, "linha"]).collect()
    by_key = {(r.lat, r.lon, r.data): r for r in firsts}
    row = by_key[(Decimal("-12.123456"), Decimal("-45.000000"), dt.datetime(2023, 5, 1, 10, 0))]
    assert row.satelite == "SAT-1" and row.linha == 2


def test_ewkt_round_trip(spark, sf):
    from brasa.plans import hotspot_jobs as J

    texts = J.point_ewkt(spark, sf)
    back = J.point_from_ewkt(spark, sf).collect()
    clean = {(r.arquivo, r.linha): r.geom for r in J.hotspot_rows_clean(spark, sf).collect()}
    assert len(back) == len(clean)
    assert all(clean[(r.arquivo, r.linha)] == r.geom for r in back)
    for r in texts.collect():
        x, y = r.ewkt[len("SRID=4326;POINT("):-1].split(" ")
        for v in (x, y):
            assert "E" not in v and "." in v and (not v.endswith("0") or v.endswith(".0"))


def test_ewkt_shortest_text(spark):
    from pyspark.sql import functions as F

    from brasa.functions.geo import ewkt

    df = spark.createDataFrame([("-12.1000", "0.0001"), ("10", "-0.5"), ("-41.12345670", "3.14159265358979")],
                               "x string, y string")
    out = df.select(ewkt(F.col("x").cast("double"), F.col("y").cast("double"),
                         F.col("x").cast("decimal(38,20)"), F.col("y").cast("decimal(38,20)")).alias("e")).collect()
    assert [r.e for r in out] == ["SRID=4326;POINT(-12.1 0.0001)", "SRID=4326;POINT(10.0 -0.5)",
                                  "SRID=4326;POINT(-41.1234567 3.14159265358979)"]
