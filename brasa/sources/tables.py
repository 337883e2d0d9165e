"""Explicit schemas of the landed source tables and a reader that applies them.

Case-system tables come from a relational extract; feed tables hold the landed
feed files (one row per file, one row per text line). Reading under a fixed
schema keeps types stable whatever the writer inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    # Fire-detection feed: one row per landed file, one row per text line.
    "focos_arquivos": _schema(
        ("arquivo", StringType()), ("grao", StringType()), ("periodo", StringType()),
        ("membro", StringType()), ("recebido_em", TimestampNTZType()),
    ),
    "focos_linhas": _schema(("arquivo", StringType()), ("linha", LongType()), ("conteudo", BinaryType())),
    # Case-tracking system.
    "movimento_processo": _schema(
        ("movimento_id", LongType()), ("processo_id", StringType()), ("data_hora", TimestampNTZType()),
        ("area_usuario_inicio_id", StringType()), ("area_usuario_destino_id", StringType()),
        ("usuario_inicio_id", LongType()), ("usuario_destino_id", LongType()),
        ("status_processo_id", IntegerType()), ("fim_da_fila", IntegerType()), ("excluido", IntegerType()),
    ),
    "processo": _schema(
        ("processo_id", StringType()), ("numero", StringType()), ("descricao", StringType()),
        ("data_formacao", TimestampNTZType()), ("municipio_id", IntegerType()),
        ("familia_processo_id", IntegerType()), ("grupo_tipo_processo_id", IntegerType()),
        ("tipo_processo_id", IntegerType()),
    ),
    "processo_cliente": _schema(("processo_id", StringType()), ("cliente_id", LongType()), ("gerador_acao", StringType())),
    "cliente": _schema(("cliente_id", LongType()), ("cep_id", StringType())),
    "area": _schema(("area_id", StringType()), ("area", StringType()), ("sigla", StringType())),
    "usuario": _schema(("usuario_id", LongType()), ("nome", StringType())),
    "codigo_processo": _schema(("tabela", StringType()), ("codigo", IntegerType()), ("nome", StringType())),
    "municipio": _schema(("municipio_id", IntegerType()), ("uf_id", StringType()), ("municipio", StringType())),
    "municipio_ba": _schema(("municipio_id", IntegerType()), ("uf_id", StringType()), ("municipio", StringType())),
    "cep": _schema(("cep_id", StringType()), ("municipio_id", IntegerType()), ("uf_id", StringType())),
}

# Feed files of a later delivery have the same form.
SCHEMAS |= {f"entrega_{name}": SCHEMAS[f"focos_{name}"] for name in ("arquivos", "linhas")}

# Parquet written by other tools may tag zone-less times as instants; such
# columns are read as stored and converted, which in a UTC session keeps the
# wall-clock value.
_TIME_COLUMNS = {"recebido_em", "data_hora", "data_formacao"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` under its explicit schema."""
    schema = SCHEMAS[name]
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception:  # the stored type of a time column differs; convert it
        loose = StructType([
            StructField(f.name, TimestampType(), True) if f.name in _TIME_COLUMNS else f for f in schema.fields
        ])
        df = spark.read.schema(loose).parquet(path)
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the source tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
