"""Importance resampling and source mixing against plain Python on small rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from brasa.llm import curriculum, importance


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    words = [*"abcdefgh", "Straße", "naïve", "x" * 63, "y" * 64, "z9" * 90, "日本"]
    rows = [(0, None, None), (1, None, ""), (2, "", "--- \n"), (3, "b", "one"), (-9, "b", "É é_e A1")]
    for i in range(4, 300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "\n", ", ", "\x7f", "\t"]) for _ in range(rng.randrange(60)))
        rows.append((i, rng.choice(["a", "a", "a", "b", "c", "ç", "Z", None]), text))
    rows.append((2**40, "b", "long " * 30_000))
    return spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)


def features(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_plain_python(spark, docs):
    target = spark.createDataFrame([(1, "a b a b c"), (2, None), (3, "naïve Straße")], "item_id long, text string")
    counts = []
    for table in (docs, target):
        counts.append(Counter(zlib.crc32(f.encode()) % 10_000 for row in table.collect() for f in features(row.text)[1]))
    s, t = counts
    whole_s, whole_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (whole_s + 10_000) / ((s[b] + 1) * (whole_t + 10_000))))
            for b in range(10_000)]
    expected, able = {}, []
    for row in docs.collect():
        words, found = features(row.text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in found)
        drawn = (int(hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[row.doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(drawn))), None]
        if len(words) >= 20:
            able.append(row.doc_id)
    able.sort(key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[:20 * len(able) // 100], 1):
        expected[i][3] = rank
    found = importance.resample(docs, target, percent=20)
    assert {r[0]: list(r)[1:] for r in found.collect()} == expected


@pytest.mark.parametrize("few", [1, 7, 10_000])
def test_key_at_equals_sorting(spark, few):
    rng = random.Random(1)
    keys = [(rng.randrange(6), rng.randrange(9)) for _ in range(300)]
    table = spark.createDataFrame(keys, "first long, second long").repartition(6).persist()
    for place in (1, 17, 150, 300):
        assert importance.key_at(table, place, few) == sorted(keys)[place - 1]
    table.unpersist()


def test_resampling_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "word " * 20)] * 50 + [(None, "other " * 20)] * 50, "doc_id long, text string")
    ranks = [r.rank for r in importance.resample(rows, rows.limit(0), percent=50).collect()]
    assert len(ranks) == 100 and sorted(r for r in ranks if r) == list(range(1, 51))
    assert importance.resample(rows.limit(0), rows).count() == 0


def test_mix_meets_targets_and_keeps_order(docs):
    mixed = [r.asDict() for r in curriculum.mix(docs).collect()]
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    total, taken, by_doc = Counter(), Counter(), Counter()
    for i, n in sizes.items():
        total[source[i]] += n
    for r in mixed:
        assert r["size"] == sizes[r["doc_id"]] and r["source_size"] == total[r["source"]]
        taken[r["source"]] += r["words"]
        by_doc[r["doc_id"]] += r["words"]
    assert set(by_doc) == set(sizes) and all(by_doc[i] <= 2 * n for i, n in sizes.items())

    names = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while set(target) != set(names):
        rest = 1.5 * sum(total.values()) - sum(2 * total[s] for s in full)
        share = {s: rest * weight[s] / sum(weight[f] for f in names if f not in full) for s in names if s not in full}
        over = {s for s in share if share[s] > 2 * total[s]}
        full |= over
        if not over:
            target = share | {s: 2 * total[s] for s in full}
    for r in mixed:
        assert r["target"] == pytest.approx(target[r["source"]])
    assert all(target[s] - 1.01 <= taken[s] <= target[s] + 1e-6 for s in names)

    ordered = sorted((r for r in mixed if r["words"]), key=lambda r: (r["position"], r["doc_id"], r["copy"]))
    place = 0
    for r in ordered:
        assert 0 <= r["position"] <= 1 and r["place"] == place
        place += r["words"]
    early = defaultdict(int)
    for r in ordered:
        early[r["source"]] += r["words"] if r["position"] < 0.5 else 0
    assert early["b"] / taken["b"] > 0.4  # its weight does not change much


def test_mix_of_nothing(docs):
    assert curriculum.mix(docs.limit(0)).count() == 0
    assert [r.words for r in curriculum.mix(docs.where("doc_id in (0, 1)")).collect()] == [0, 0]
