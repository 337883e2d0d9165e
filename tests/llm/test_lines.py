"""Classes of short lines, and what the removal of repeated lines leaves of them."""

from brasa.llm import line_join

LONG = "a line that is long enough to be compared by its edits"
TEXTS = [(1, f"Summary\n{LONG}\n \t\r\n}}"), (2, f"Summary\n{LONG}!\n}}\nSummery"), (3, None), (4, "}")]


def test_every_line_with_text_has_a_class(spark):
    found = line_join.line_classes(spark.createDataFrame(TEXTS, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no): (r.first_doc, r.first_line) for r in found} == {
        (1, 0): (1, 0), (1, 1): (1, 1), (1, 3): (1, 3),
        (2, 0): (1, 0), (2, 1): (1, 1), (2, 2): (1, 3), (2, 3): (2, 3), (4, 0): (1, 3)}
    assert all(r.duplicate == ((r.doc_id, r.line_no) != (r.first_doc, r.first_line)) for r in found)


def test_short_repeats_stay_if_asked(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    kept = dict(map(tuple, line_join.without_duplicates(docs, shortest=32).collect()))
    assert kept == {**dict(TEXTS), 2: "Summary\n}\nSummery"}
    assert dict(map(tuple, line_join.without_duplicates(docs).collect())) == {1: TEXTS[0][1], 2: "Summery", 3: None}


def test_near_copies_leave_no_fragment(spark):
    body = [" ".join(f"{word}{i * i}" for word in ("several", "documents", "share", "this", "line")) + "." for i in range(3, 13)]
    changed = [*body[:4], "a sentence that only the copies have, which is long enough to count", *body[5:]]
    docs = [(1, "\n".join(body)), (2, "\n".join(changed)), (3, "\n".join(changed)),
            (4, f"{changed[4]}\nand a text of its own that goes on for a while, in words nobody else uses"),
            (5, "\n".join(["the same line again and again, but in one document"] * 20)), (6, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    kept = dict(map(tuple, line_join.without_duplicates(frame, copied=0.8).collect()))
    # The copies' own line is gone with them, so document 4 keeps it.
    assert kept == {1: docs[0][1], 4: docs[3][1], 5: docs[4][1].split("\n")[0], 6: None}
    assert 2 in dict(map(tuple, line_join.without_duplicates(frame).collect()))
