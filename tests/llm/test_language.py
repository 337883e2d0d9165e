"""Rejection limits of language models."""

import tracemalloc

import pyarrow as pa

from brasa.llm import language


def test_many_copies_of_a_text_leave_no_language_without_a_limit(spark):
    texts = [("the house stands by the river", "en"), ("uma casa fica perto do rio", "pt")]
    model = language.train(spark.createDataFrame(texts * 2100, "text string, lang string"))
    assert set(model.limits) == {"en", "pt"}
    strange = spark.createDataFrame([("xqzw kjvx qqzk",), texts[0][:1], texts[1][:1]], "text string")
    assert [r.rejected for r in language.identify(strange, model).collect()] == [True, False, False]


def test_counting_a_large_batch_takes_little_memory():
    text = "abc def ghi " * 40_000
    batch = pa.RecordBatch.from_pydict({"text": [text] * 16, "lang": ["x"] * 16})
    tracemalloc.start()
    try:
        total = sum(sum(counts["n"].to_pylist()) for counts in language.counted(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == 16 * len(text)
    assert peak < 150 << 20
