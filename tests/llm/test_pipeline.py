"""Each stage of the corpus pipeline on small documents. Toxic texts and credentials are made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

CLEAN = "river stone garden window market morning letter bridge summer yellow paper kitchen".split()
TOXIC = "vile scum filthy idiot worthless trash".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        words = [rng.choice(CLEAN) + str(rng.randrange(50)) for _ in range(60)]
        if i % 3 == 0:
            words = [rng.choice(TOXIC) if k % 2 else w for k, w in enumerate(words)]
        rows.append((i, "\n".join(" ".join(words[k:k + 12]) for k in range(0, 60, 12)), "en", "s", 1))
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(path / "documents.parquet"))
    labels = [(i, 1, int(i % 3 == 0)) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()], "doc_id long, text string, score double")


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 3}


def test_one_document_of_a_group_stays(spark, folder):
    words = [f"word{i}" for i in range(80)]
    other = [*words[:40], "changed", *words[41:]]
    texts = {1: " ".join(words), 2: " ".join(other), 3: " ".join(words[::-1]), 4: None, 5: ""}
    kept = pipeline.drop_near_duplicates(spark, _docs(spark, texts), folder)
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, 5}


def test_near_copies_leave_no_fragment_after_both_stages(spark, folder):
    lines = [" ".join(f"{w}{i * i}" for w in CLEAN[:8]) for i in range(4, 14)]
    near = [*lines[:6], lines[6].replace("196", "changed"), *lines[7:]]
    near[3] = "a line that only the copy has, with words of its own"
    docs = pipeline.drop_repeated_lines(spark, _docs(spark, {1: "\n".join(lines), 2: "\n".join(near)}), folder)
    kept = pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, "\n".join(lines))]


def test_secrets_are_masked_and_columns_stay(spark, folder):
    texts = {1: "token=abcdefgh1234 end", 2: "nothing here", 3: None}
    kept = pipeline.redact_secrets(spark, _docs(spark, texts), folder).collect()
    assert {r.doc_id: r.text for r in kept} == {1: "[REDACTED] end", 2: "nothing here", 3: None}
    assert {r.score for r in kept} == {0.5}


def test_whole_run(spark, folder):
    pieces = pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {i for i in range(300) if i % 3}
    assert pieces.where("offset + length > 1024").count() == 0
