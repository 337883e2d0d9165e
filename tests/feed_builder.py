"""Build small feed tables (landed files and their lines) for tests.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from brasa.sources.tables import SCHEMAS

ANNUAL_HEADER = "latitude,longitude,data_pas,satelite,pais,estado,municipio,bioma,frp"
RECENT_HEADER = "foco_id,lat,lon,data_hora_gmt,satelite,pais,estado,municipio,bioma,frp"


class Feed:
    def __init__(self):
        self.files: list[tuple] = []
        self.lines: list[tuple] = []

    def add(self, name: str, grain: str, period: str, lines: list[str], received: dt.datetime,
            member: str | None = None, encoding: str = "utf-8") -> "Feed":
        self.files.append((name, grain, period, member, received))
        for i, text in enumerate(lines, start=1):
            self.lines.append((name, i, bytearray(text.encode(encoding))))
        return self

    def frames(self, spark):
        arquivos = spark.createDataFrame(self.files, SCHEMAS["focos_arquivos"])
        linhas = spark.createDataFrame(self.lines, SCHEMAS["focos_linhas"])
        return arquivos, linhas

    def write(self, spark, folder: str) -> str:
        arquivos, linhas = self.frames(spark)
        arquivos.write.parquet(f"{folder}/focos_arquivos.parquet")
        linhas.write.parquet(f"{folder}/focos_linhas.parquet")
        return folder


def recent(i: int, lat: str, lon: str, when: str, sat: str = "SAT-1", state: str = "BAHIA",
           municipio: str = "SÃO DESIDÉRIO", bioma: str = "Cerrado") -> str:
    return f"id{i},{lat},{lon},{when},{sat},Brasil,{state},{municipio},{bioma},1.0"


def annual(lat: str, lon: str, when: str, sat: str = "SAT-1", state: str = "BAHIA",
           municipio: str = "SÃO DESIDÉRIO", bioma: str = "Cerrado") -> str:
    return f"{lat},{lon},{when},{sat},Brasil,{state},{municipio},{bioma},1.0"
