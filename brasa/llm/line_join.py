"""Near-duplicate lines: an exact edit-distance join by shared segments, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.operators.components import components
from brasa.session import ensure_checkpointing

#: Signatures up to this many (8 bytes each) are broadcast to pick their lines; beyond it the lines are shuffled.
BROADCAST_ROWS = 2_000_000


def has_chars(line: Column, least: int) -> Column:
    """Whether a line has ``least`` characters or more between its edge blanks."""
    return F.length(F.trim(line)) >= least


def lines_of(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """``(doc_id, line_no, line, key)`` for lines of ``min_chars`` characters or more; equal lines have equal keys.

    Lines of nothing but white space are left out.
    """
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
            .where(has_chars(F.col("line"), min_chars) & F.col("line").rlike(r"[^\s\p{Z}]"))
            .withColumn("key", F.xxhash64("line")))


def segment_signatures(line: Column, edits: int) -> Column:
    """Hashes such that any two lines within ``edits`` edits share one.

    The shorter of two lines, cut into ``edits + 1`` even segments, has one that
    the edits leave whole, so the longer line holds it, shifted by no more than
    the edits on either side allow. Every line therefore gives the substrings
    that could match a segment of a line of its own length or up to ``edits``
    shorter; its own segments are among them.
    """
    parts, found = edits + 1, []
    for shorter in range(parts):
        length = F.length(line) - shorter
        size, longer = F.floor(length / parts), length % parts
        for i in range(parts):  # the last segments take the remainder
            start = i * size + F.greatest(F.lit(0), i - parts + longer) + 1
            span = size + F.when(i >= parts - longer, 1).otherwise(0)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                piece = F.substring(line, (start + shift).cast("int"), span.cast("int"))
                found.append(F.xxhash64(length, F.lit(i), piece))
    return F.array_distinct(F.array(*found))


def letter_parity(line: Column) -> Column:
    """One bit for each of 64 classes of characters: whether their number is odd. An edit flips two at most."""
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, letter: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)))


def pair_parity(line: Column) -> Column:
    """Like :func:`letter_parity` for 64 classes of neighbouring characters. An edit flips four at most."""
    def flip(state: Column, letter: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (31 * state["last"] + F.ascii(letter)) % 64)
        return F.struct(F.ascii(letter).alias("last"), state["bits"].bitwiseXOR(bit).alias("bits"))

    start = F.struct(F.lit(0).alias("last"), F.lit(0).cast("long").alias("bits"))
    return F.aggregate(F.split(line, ""), start, flip, lambda state: state["bits"])


def _picked(rows: DataFrame, keys: DataFrame, by: str) -> DataFrame:
    """Rows whose ``by`` is among the checkpointed ``keys``; those are broadcast only if they are few."""
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, by, "left_semi")


def similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs ``(a, b)`` of keys of different lines that at most ``edits`` edits of a character tell apart."""
    # Signing the lines is most of the work, so it is done once for the two steps that need it.
    signed = (lines.select("key", segment_signatures(F.col("line"), edits).alias("signatures")).checkpoint()
              .select("key", F.explode("signatures").alias("signature")))
    # Smallest and largest key are summed up before the shuffle, so a common line costs a row a task.
    shared = (signed.groupBy("signature").agg(F.min("key").alias("lo"), F.max("key").alias("hi"))
              .where("lo < hi").select("signature").checkpoint())
    members = _picked(signed, shared, "signature").distinct().checkpoint()
    keys = members.select("key").distinct().checkpoint()
    texts = _picked(lines.select("key", "line"), keys, "key").dropDuplicates(["key"]).checkpoint()
    traits = texts.select("key", F.length("line").alias("length"), letter_parity(F.col("line")).alias("letters"),
                          pair_parity(F.col("line")).alias("pairs"))
    rows = members.join(traits, "key").checkpoint()
    a, b = (rows.select("signature", *[F.col(c).alias(f"{c}_{side}") for c in ("key", "length", "letters", "pairs")])
            for side in "ab")
    # Pairs that length or letters already rule out are not formed.
    possible = ((F.col("key_a") < F.col("key_b")) & (F.abs(F.col("length_a") - F.col("length_b")) <= edits)
                & (F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2 * edits)
                & (F.bit_count(F.col("pairs_a").bitwiseXOR(F.col("pairs_b"))) <= 4 * edits))
    pairs = (a.join(b, (a["signature"] == b["signature"]) & possible)
             .select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct())
    one, other = texts.toDF("a", "line_a"), texts.toDF("b", "line_b")
    return (pairs.join(one, "a").join(other, "b")
            .where(F.levenshtein("line_a", "line_b", edits) >= 0).select("a", "b"))


def line_classes(docs: DataFrame, edits: int = 2, min_chars: int = 32, shortest: int = 1) -> DataFrame:
    """``(doc_id, line_no, chars, first_doc, first_line, duplicate)`` for each line of ``docs`` (doc_id, text).

    Lines belong together if a chain of lines leads from one to the other, each
    within ``edits`` edits of the last. ``first_doc`` and ``first_line`` name the
    first line of the class by ``doc_id`` and position; all others are
    duplicates. Lines shorter than ``min_chars`` without edge blanks belong
    together only if they are equal: a few edits make another word of them.
    Blank lines and null texts have no class, nor have lines under ``shortest``
    characters. Repeated rows of a document count as one. Equal lines are told
    by 64-bit hashes.
    """
    ensure_checkpointing(docs.sparkSession)
    lines = lines_of(docs, shortest)
    classes = components(similar_lines(lines.where(has_chars(F.col("line"), min_chars)), edits)).toDF("key", "class")
    placed = (lines.select("doc_id", "line_no", "key", F.length("line").alias("chars")).join(classes, "key", "left")
              .withColumn("class", F.coalesce("class", "key")))
    # Written first, so that the join below can split a class that holds a large share of the lines.
    first = placed.groupBy("class").agg(F.min(F.struct("doc_id", "line_no")).alias("first")).checkpoint()
    here = F.struct("doc_id", "line_no")
    return placed.join(first, "class").select(
        "doc_id", "line_no", "chars", F.col("first.doc_id").alias("first_doc"), F.col("first.line_no").alias("first_line"),
        (~here.eqNullSafe(F.col("first"))).alias("duplicate"))


def _copied(docs: DataFrame, classes: DataFrame, share: float) -> DataFrame:
    """Ids of documents that have ``share`` or more of their text in lines of earlier documents."""
    repeated = (classes.where("duplicate and first_doc != doc_id").groupBy("doc_id").agg(F.sum("chars").alias("repeated")))
    sizes = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("size"))
    return repeated.join(sizes, "doc_id").where(F.col("repeated") >= share * F.col("size")).select("doc_id")


def without_duplicates(docs: DataFrame, edits: int = 2, min_chars: int = 32, shortest: int = 1,
                       copied: float | None = None) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; a document left without text goes too.

    Lines under ``shortest`` characters stay, however often they repeat.
    Documents with nothing to remove stay as they are, empty and null ones
    included. A document that has a share ``copied`` or more of its text in
    lines of earlier documents is a near copy: it goes as a whole, since the
    few lines of its own make no text, and its lines do not count as earlier
    ones for others.
    """
    classes = line_classes(docs.select("doc_id", "text"), edits, min_chars, shortest)
    if copied is not None:
        classes = classes.checkpoint()
        copies = _copied(docs.select("doc_id", "text"), classes, copied).checkpoint()
        docs = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
        left = classes.join(copies, "doc_id", "left_anti")
        line = F.struct("doc_id", "line_no")
        first = left.groupBy("first_doc", "first_line").agg(F.min(line).alias("first")).checkpoint()
        classes = left.join(first, ["first_doc", "first_line"]).withColumn("duplicate", line != F.col("first"))
    gone = (classes.where("duplicate and doc_id is not null").groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone")))
    # Numbers of the lines that stay, then those lines: in proportion to their number.
    lines = F.split("text", "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    rest = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest)
    return (docs.join(gone, "doc_id", "left").withColumn("text", text)
            .where(F.col("_gone").isNull() | (F.trim("text") != "")).select(docs.columns))
