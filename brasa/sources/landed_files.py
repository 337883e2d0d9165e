"""Fetching feed files and turning landed files into the line and manifest tables.

``fetch_files`` downloads on the executors: each task streams its share of
the due files to the landing folder (any filesystem pyarrow can open) and
returns one status row per file; a failed download is logged and skipped.

``read_landed`` gives one row per text line, keeping the raw bytes so that the
encoding can be decided per file later. Plain CSV files are read in splits, by
as many tasks as their size asks for. A ZIP archive is read from the first
member whose name ends with the expected CSV name, in any folder; an archive
that cannot be opened or lacks that member yields no lines and a status saying
why. A ZIP is not splittable, so one task unpacks it, a block of lines at a
time: it holds the compressed archive (under 2 GB), never the whole member.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import logging
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

FETCH_SCHEMA = "arquivo string, url string, path string, status string, bytes long, error string"
LINE_SCHEMA = "arquivo string, linha long, conteudo binary, membro string, status string"

# Seconds allowed for one download.
FETCH_TIMEOUT = 300


def _fetch_partition(dest_dir: str, timeout: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.request

        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(dest_dir)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            out = []
            for name, url in zip(batch["arquivo"], batch["url"]):
                target = posixpath.join(root, name)
                try:
                    # Readers never see a partial file: it gets its name once it is complete.
                    partial = posixpath.join(root, f".{name}.{uuid.uuid4().hex}")
                    with urllib.request.urlopen(url, timeout=timeout) as response, \
                            filesystem.open_output_stream(partial) as sink:
                        size, expected = 0, response.headers.get("Content-Length")
                        while chunk := response.read(1 << 20):
                            sink.write(chunk)
                            size += len(chunk)
                    if expected is not None and size != int(expected):
                        filesystem.delete_file(partial)
                        raise OSError(f"{size} of {expected} bytes arrived")
                    filesystem.move(partial, target)
                    out.append((name, url, target, "ok", size, None))
                except Exception as exc:  # a failed download is reported, not raised
                    log.warning("download of %s failed: %s", url, exc)
                    out.append((name, url, None, "failed", 0, str(exc)))
            yield pd.DataFrame(out, columns=["arquivo", "url", "path", "status", "bytes", "error"])
    return run


def fetch_files(manifest: DataFrame, dest_dir: str, timeout: int = FETCH_TIMEOUT,
                tasks: int | None = None) -> DataFrame:
    """Download ``manifest`` rows (arquivo, url) into ``dest_dir``; one status row per file."""
    spread = manifest.select("arquivo", "url").repartition(tasks) if tasks else manifest.select("arquivo", "url")
    return spread.mapInPandas(_fetch_partition(dest_dir, timeout), FETCH_SCHEMA)


def feed_urls(spark: SparkSession, base_url: str, files: list[str]) -> DataFrame:
    """Manifest of publication URLs for the given file names."""
    return spark.createDataFrame([(a, f"{base_url.rstrip('/')}/{a}") for a in files], "arquivo string, url string")


_BROKEN = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, OSError, ValueError)


def _find_member(name: str, content: pa.Buffer) -> tuple[str | None, str]:
    """The CSV member of an archive and its status. The member is read to its end once, which checks it."""
    expected = name[: -len(".zip")] + ".csv"
    try:
        with zipfile.ZipFile(pa.BufferReader(content)) as archive:
            names = archive.namelist()
            member = next((m for m in names if m.endswith(expected)), None)
            if member is None:
                return (names[0] if names else None), "no_member"
            with archive.open(member) as text:
                while text.read(1 << 20):
                    pass
            return member, "ok"
    except _BROKEN:
        return None, "corrupt"


def _rows(name: str, numbers: list, lines: list, member: str | None, status: str) -> pa.RecordBatch:
    size = len(lines)
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * size), pa.array(numbers, pa.int64()), pa.array(lines, pa.binary()),
         pa.array([member] * size, pa.string()), pa.array([status] * size)],
        ["arquivo", "linha", "conteudo", "membro", "status"])


def unpack(batches: Iterator[pa.RecordBatch], block: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Lines of the CSV member of each archive (path, content), ``block`` at a time."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            name = posixpath.basename(path)
            member, status = _find_member(name, content.as_buffer())
            first = 1
            if status == "ok":
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive, archive.open(member) as text:
                    while lines := [line.rstrip(b"\n").removesuffix(b"\r") for line in itertools.islice(text, block)]:
                        yield _rows(name, list(range(first, first + len(lines))), lines, member, status)
                        first += len(lines)
            if first == 1:
                yield _rows(name, [None], [None], member, status)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each split on from its first byte: they rise through the file, with gaps."""
    seen: dict[tuple[str, int], int] = {}
    for batch in batches:
        numbers = []
        for split in zip(batch["arquivo"].to_pylist(), batch["start"].to_pylist()):
            seen[split] = seen.get(split, 0) + 1
            numbers.append(split[1] + seen[split])
        yield pa.RecordBatch.from_arrays([batch["arquivo"], pa.array(numbers, pa.int64()), batch["conteudo"]],
                                         ["arquivo", "linha", "conteudo"])


def _plain_lines(spark: SparkSession, landing_dir: str, pattern: str) -> DataFrame:
    """Lines of plain files. The text source keeps their bytes as they are."""
    line = F.regexp_replace(F.decode(F.col("value").cast("binary"), "ISO-8859-1"), "\r$", "")
    lines = (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(landing_dir)
             .select(F.col("_metadata.file_name").alias("arquivo"), F.col("_metadata.file_block_start").alias("start"),
                     F.encode(line, "ISO-8859-1").alias("conteudo")))
    return lines.mapInArrow(_numbered, "arquivo string, linha long, conteudo binary")


def read_landed(spark: SparkSession, landing_dir: str, pattern: str = "focos_*") -> DataFrame:
    """Lines of every landed file (one row per line; files without lines give one null line)."""
    def files(kind: str) -> DataFrame:
        return spark.read.format("binaryFile").option("pathGlobFilter", f"{pattern}{kind}").load(landing_dir)

    archives = files(".zip").select("path", "content").mapInArrow(unpack, LINE_SCHEMA)
    none, ok = F.lit(None).cast("string").alias("membro"), F.lit("ok").alias("status")
    # Spark skips files without a byte when it reads, but not when it lists them.
    listed = [(posixpath.basename(path),) for path in files(".csv").inputFiles()]
    filled = files(".csv").select(F.element_at(F.split("path", "/"), -1).alias("arquivo"))
    empty = spark.createDataFrame(listed, "arquivo string").join(filled, "arquivo", "left_anti").select(
        "arquivo", F.lit(None).cast("long").alias("linha"), F.lit(None).cast("binary").alias("conteudo"), none, ok)
    plain = _plain_lines(spark, landing_dir, f"{pattern}.csv").select("arquivo", "linha", "conteudo", none, ok)
    return archives.unionByName(plain).unionByName(empty)


def _grain(name):
    return (F.when(name.startswith("focos_br_todos-sats_"), F.lit("anual"))
            .when(name.startswith("focos_mensal_br_"), F.lit("mensal"))
            .when(name.startswith("focos_diario_br_"), F.lit("diario")))


def landed_tables(lines: DataFrame, received_at: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(manifest, lines) in the shape of the landed feed tables from :func:`read_landed` output."""
    per_file = lines.groupBy("arquivo").agg(F.first("membro", ignorenulls=True).alias("membro"),
                                            F.first("status").alias("_status"))
    name = F.col("arquivo")
    manifest = per_file.select(
        "arquivo", _grain(name).alias("grao"), F.regexp_extract(name, r"_(\d{4,8})(?:_v\d+)?\.(?:zip|csv)$", 1)
        .alias("periodo"),
        F.when(name.endswith(".zip") & (F.col("_status") != "corrupt"), F.col("membro")).alias("membro"),
        F.lit(received_at).cast("timestamp_ntz").alias("recebido_em"))
    body = lines.where(F.col("linha").isNotNull()).select("arquivo", "linha", "conteudo")
    return manifest, body
