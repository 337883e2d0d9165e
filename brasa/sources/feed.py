"""Landed feed files: archive members, encodings, headers, status and parsing.

The feed arrives as two tables: one row per landed file (``focos_arquivos``)
and one row per text line (``focos_linhas``, the CSV member for archives).
Per-file facts (encoding, header) come from one aggregation over the lines;
that result has one row per landed file, so it is broadcast back to the lines
after a size check, and the data lines are parsed in one narrow pass with no
shuffle of the line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions.text import decode_line, null_if_token, split_csv_line
from brasa.session import broadcast_checked, spread

# Required header names per dialect, in reporting order; the first three are
# the latitude, longitude and time columns of that dialect.
ANNUAL_REQUIRED = ["latitude", "longitude", "data_pas", "satelite", "pais", "estado", "municipio", "bioma"]
RECENT_REQUIRED = ["lat", "lon", "data_hora_gmt", "satelite", "pais", "estado", "municipio", "bioma"]

# Output names of the parsed text fields, aligned with the lists above.
PARSED_FIELDS = ["lat_text", "lon_text", "data_text", "satelite", "pais", "estado", "municipio", "bioma"]


def zip_member_resolve(arquivos: DataFrame) -> DataFrame:
    """For each yearly archive, the CSV member to read or why it is skipped."""
    annual = arquivos.where(F.col("grao") == "anual")
    expected = F.regexp_replace(F.col("arquivo"), r"\.zip$", ".csv")
    status = (F.when(F.col("membro").isNull(), F.lit("corrupt"))
              .when(F.col("membro").endswith(expected), F.lit("ok"))
              .otherwise(F.lit("no_member")))
    return annual.select("arquivo", "membro", status.alias("status"))


def file_facts(linhas: DataFrame) -> DataFrame:
    """Per file: encoding verdict, line count and raw header, in one pass."""
    return linhas.groupBy("arquivo").agg(
        F.bool_and(F.is_valid_utf8(F.col("conteudo").cast("string"))).alias("_utf8"),
        F.count(F.lit(1)).alias("_lines"),
        F.min_by("conteudo", "linha").alias("_header_raw"),
        F.min("linha").alias("_header_linha"),
    ).select(
        "arquivo",
        F.when(F.col("_utf8"), F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"),
        F.col("_lines").cast("bigint").alias("lines"),
        F.col("_header_raw").alias("header_raw"),
        F.col("_header_linha").alias("header_linha"),
    )


def csv_encoding_detect(linhas: DataFrame) -> DataFrame:
    """UTF-8 when every line of the file is valid UTF-8, else Latin-1."""
    return file_facts(linhas).select("arquivo", "encoding")


def _required_for(grao):
    return F.when(grao == "anual", F.array(*map(F.lit, ANNUAL_REQUIRED))).otherwise(
        F.array(*map(F.lit, RECENT_REQUIRED)))


def file_headers(arquivos: DataFrame, linhas: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Per landed file with lines: grain, encoding, header names and missing names."""
    facts = file_facts(linhas) if facts is None else facts
    files = arquivos.select("arquivo", "grao", "periodo", "recebido_em")
    header = split_csv_line(decode_line(F.col("header_raw"), F.col("encoding")))
    with_names = facts.join(files, "arquivo").withColumn("header", header)
    required = _required_for(F.col("grao"))
    missing = F.filter(required, lambda name: ~F.array_contains(F.col("header"), name))
    return with_names.withColumn("missing", missing).withColumn("accepted", F.size("missing") == 0)


def feed_header_validate(arquivos: DataFrame, linhas: DataFrame) -> DataFrame:
    """Required header names absent from each file; files missing any are rejected."""
    return file_headers(arquivos, linhas).select("arquivo", "missing", "accepted")


def file_load_status(arquivos: DataFrame, linhas: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """One status per landed file: corrupt, no_member, no_lines, missing_columns or accepted."""
    zips = zip_member_resolve(arquivos).select("arquivo", F.col("status").alias("_zip"))
    heads = file_headers(arquivos, linhas, facts).select("arquivo", "lines", "accepted", "encoding", "header",
                                                  "header_linha")
    joined = arquivos.join(zips, "arquivo", "left").join(heads, "arquivo", "left")
    status = (F.when(F.col("_zip").isin("corrupt", "no_member"), F.col("_zip"))
              .when(F.col("lines").isNull(), F.lit("no_lines"))
              .when(~F.col("accepted"), F.lit("missing_columns"))
              .otherwise(F.lit("accepted")))
    data_lines = F.greatest(F.coalesce(F.col("lines"), F.lit(0)) - 1, F.lit(0)).cast("bigint")
    return joined.select("arquivo", "grao", "periodo", "recebido_em", status.alias("status"),
                         data_lines.alias("data_lines"), "encoding", "header", "header_linha")


def accepted_files(arquivos: DataFrame, linhas: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Accepted files with what parsing needs: encoding and field positions."""
    status = file_load_status(arquivos, linhas) if status is None else status
    st = status.where(F.col("status") == "accepted")
    cols = [F.col(c) for c in ("arquivo", "grao", "periodo", "recebido_em", "encoding", "header_linha")]
    positions = []
    for i, out in enumerate(PARSED_FIELDS):
        name = F.when(F.col("grao") == "anual", F.lit(ANNUAL_REQUIRED[i])).otherwise(F.lit(RECENT_REQUIRED[i]))
        positions.append(F.array_position(F.col("header"), name).cast("int").alias(f"_pos_{out}"))
    return st.select(*cols, F.size("header").alias("_width"), *positions)


def parse_lines(linhas: DataFrame, files: DataFrame) -> DataFrame:
    """Parse data lines of the given files; ``files`` comes from :func:`accepted_files`.

    ``files`` is joined as it comes: mark it for a broadcast, or write it first,
    so that Spark knows that it is small.
    Returns every data line with ``_fields_ok`` telling whether its field count
    matches the header, plus the named text fields.
    """
    joined = spread(linhas).join(files, "arquivo").where(F.col("linha") != F.col("header_linha"))
    fields = split_csv_line(decode_line(F.col("conteudo"), F.col("encoding")))
    with_fields = joined.withColumn("_fields", fields)
    ok = F.size("_fields") == F.col("_width")
    named = [null_if_token(F.try_element_at("_fields", F.col(f"_pos_{out}"))).alias(out) for out in PARSED_FIELDS]
    known = {"arquivo", "grao", "periodo", "recebido_em", "encoding", "header_linha", "_width"}
    extra = [c for c in files.columns if c not in known and not c.startswith("_pos_")]
    return with_fields.select("arquivo", "linha", "grao", "periodo", "recebido_em", *extra,
                              ok.alias("_fields_ok"), *named)


def parse_accepted(arquivos: DataFrame, linhas: DataFrame) -> DataFrame:
    """Parsed data lines of all accepted files."""
    return parse_lines(linhas, broadcast_checked(accepted_files(arquivos, linhas)))


def feed_rows_parse(arquivos: DataFrame, linhas: DataFrame) -> DataFrame:
    """Named text fields of every well-formed data line of the accepted files."""
    parsed = parse_accepted(arquivos, linhas)
    return parsed.where(F.col("_fields_ok")).select("arquivo", "linha", *PARSED_FIELDS)
