"""Fetching and unpacking landed feed files (local file URLs; contents made up for the test)."""

import datetime as dt
import io
import tracemalloc
import zipfile

import pyarrow as pa

from brasa.sources import feed
from brasa.sources.landed_files import feed_urls, fetch_files, landed_tables, read_landed, unpack


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_fetch_and_unpack(spark, tmp_path):
    source = tmp_path / "publisher"
    source.mkdir()
    header = b"latitude,longitude,data_pas,satelite,pais,estado,municipio,bioma"
    row = "-12.5,-45.5,2023-05-01 10:00:00,SAT,Brasil,BAHIA,SÃO DESIDÉRIO,Cerrado".encode("latin-1")
    (source / "focos_br_todos-sats_2023.zip").write_bytes(
        _zip({"tmp/focos_br_todos-sats_2023.csv": header + b"\r\n" + row + b"\r\n"}))
    (source / "focos_br_todos-sats_2022.zip").write_bytes(_zip({"leiame.txt": b"nothing"}))
    (source / "focos_br_todos-sats_2021.zip").write_bytes(b"not an archive")
    (source / "focos_diario_br_20250101.csv").write_bytes(
        b"foco_id,lat,lon,data_hora_gmt,satelite,pais,estado,municipio,bioma\n"
        + "a,-12,-45,2025-01-01 08:00:00,SAT,Brasil,BAHIA,SÃO DESIDÉRIO,Cerrado\n".encode())
    names = sorted(p.name for p in source.iterdir()) + ["focos_diario_br_20250102.csv"]  # the last never published
    landing = tmp_path / "landing"
    status = {r.arquivo: r.status for r in fetch_files(feed_urls(spark, source.as_uri(), names), str(landing),
                                                       timeout=5, tasks=2).collect()}
    assert status["focos_diario_br_20250102.csv"] == "failed"
    assert sum(s == "ok" for s in status.values()) == 4

    manifest, lines = landed_tables(read_landed(spark, str(landing)), dt.datetime(2025, 1, 2))
    members = {r.arquivo: r.membro for r in manifest.collect()}
    assert members["focos_br_todos-sats_2023.zip"] == "tmp/focos_br_todos-sats_2023.csv"
    assert members["focos_br_todos-sats_2021.zip"] is None
    st = {r.arquivo: r.status for r in feed.file_load_status(manifest, lines).collect()}
    assert st == {"focos_br_todos-sats_2023.zip": "accepted", "focos_br_todos-sats_2022.zip": "no_member",
                  "focos_br_todos-sats_2021.zip": "corrupt", "focos_diario_br_20250101.csv": "accepted"}
    parsed = {r.arquivo: r.municipio for r in feed.feed_rows_parse(manifest, lines).collect()}
    assert parsed["focos_br_todos-sats_2023.zip"] == parsed["focos_diario_br_20250101.csv"] == "SÃO DESIDÉRIO"


def test_large_member_is_unpacked_in_blocks():
    line = b"-12.5,-45.5,2023-05-01 10:00:00,SAT,Brasil,BAHIA,BARRA,Cerrado\r\n"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive, archive.open("focos_br_todos-sats_2023.csv", "w") as member:
        for _ in range(40):
            member.write(line * 10_000)
    batch = pa.RecordBatch.from_arrays([pa.array(["file:/a/focos_br_todos-sats_2023.zip"]), pa.array([buffer.getvalue()])],
                                       ["path", "content"])
    tracemalloc.start()
    rows = 0
    for block in unpack(iter([batch]), 2_000):
        assert block["linha"][0].as_py() == rows + 1 and block["conteudo"][0].as_py() == line[:-2]
        rows += block.num_rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 400_000 and peak < rows * len(line) // 8


def test_plain_files_are_read_in_splits(spark, tmp_path):
    lines = [f"{i},São {'x' * (i % 40)}" for i in range(20_000)]
    (tmp_path / "focos_diario_br_20250101.csv").write_bytes("\r\n".join(lines).encode("latin-1"))
    (tmp_path / "focos_diario_br_20250102.csv").write_bytes(b"")
    (tmp_path / "focos_diario_br_20250103.csv").write_bytes(b"a\n\nb\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        found = read_landed(spark, str(tmp_path))
        rows = sorted((r.arquivo, r.linha or 0, r.conteudo) for r in found.collect())
        assert found.rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [bytes(r[2]).decode("latin-1") for r in rows if r[0].endswith("01.csv")] == lines
    assert len({r[:2] for r in rows}) == len(rows)
    assert [r[2] for r in rows if not r[0].endswith("01.csv")] == [None, b"a", b"", b"b"]
