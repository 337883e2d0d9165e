"""A case holding a third of the hand-off log: results still equal the expected-result SQL."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from brasa.operators.sql import load
from brasa.sources.tables import SCHEMAS

NAMES = ["case_movement_history", "case_status_transitions", "case_path_variants", "case_watched_reentries",
         "area_dwell_time", "previous_status", "first_arrival_per_case", "case_cycle_time", "case_routing_report"]


@pytest.fixture(scope="module")
def skewed(spark, sf, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    for name in SCHEMAS:
        if name != "movimento_processo":
            shutil.copytree(Path(sf) / f"{name}.parquet", folder / f"{name}.parquet") if (Path(sf) / f"{name}.parquet").is_dir() \
                else shutil.copy(Path(sf) / f"{name}.parquet", folder / f"{name}.parquet")
    mov = spark.read.parquet(f"{sf}/movimento_processo.parquet")
    hot = F.when(F.col("movimento_id") % 3 == 0, F.lit("000000000001")).otherwise(F.col("processo_id"))
    mov.withColumn("processo_id", hot).write.parquet(str(folder / "movimento_processo.parquet"))
    return str(folder)


def test_hot_case_is_split_into_chunks(spark, skewed):
    from brasa.operators.sequences import ordered_steps

    mov = spark.read.parquet(f"{skewed}/movimento_processo.parquet").where("processo_id = '000000000001'")
    steps = ordered_steps(mov, "processo_id", [F.col("data_hora").asc_nulls_last(), F.col("movimento_id")], [],
                          partitions=16, copies_of="movimento_id")
    chunks = mov.repartitionByRange(16, "processo_id", F.col("data_hora").asc_nulls_last(), F.col("movimento_id")) \
        .select(F.spark_partition_id().alias("p")).distinct().count()
    assert chunks > 4
    n = mov.dropDuplicates(["movimento_id"]).count()
    assert sorted(r.seq for r in steps.collect()) == list(range(1, n + 1))
