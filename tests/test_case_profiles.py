"""Month-end backlog, client histories, report changes and fires beside cases, against plain Python on small odd rows."""

import datetime as dt
import random
from collections import Counter

import pytest

from brasa.operators import backlog, clients, fires_and_cases, report_changes
from brasa.operators.routing import case_routing_report
from brasa.sources.tables import SCHEMAS, Tables

D = dt.datetime


def _log(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        at = D(2019, 1, 1) + dt.timedelta(days=rng.randrange(900)) if rng.random() > 0.05 else None
        rows.append((i, rng.choice(["1", "2", "3", "4", "5 ", "5", " ", "", None]), at, "0001",
                     rng.choice(["0001", "0002", "0002 ", None]), 1, 2, 3, 0, rng.choice([0, 0, 0, 1, None])))
    return rows + rng.sample(rows, 40)  # the extract repeats rows


@pytest.mark.parametrize("first, last", [(dt.date(2019, 6, 1), dt.date(2021, 3, 1)), (dt.date(2020, 2, 1), dt.date(2020, 2, 1))])
def test_month_end_backlog_equals_replay(spark, first, last):
    rows = _log(3)
    found = backlog.month_end_backlog(spark.createDataFrame(rows, SCHEMAS["movimento_processo"]).repartition(3), first, last)
    expected, month = {}, first
    while month <= last:
        after = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
        place = {}
        for i, case, at, _, area, *_, deleted in rows:
            if deleted == 0 and at and at.date() < after and (case or "").rstrip(" "):
                place[case] = max(place.get(case, (D(1, 1, 1), -1, None)), (at, i, area), key=lambda p: p[:2])
        for at, _, area in place.values():
            cases, arrived, oldest = expected.get((month, area), (0, 0, at))
            expected[month, area] = (cases + 1, arrived + (at.date() >= month), min(oldest, at))
        month = after
    assert {(r.month, r.area_id): (r.cases, r.arrived, r.oldest_at) for r in found.collect()} == expected


def test_blocks_cover_each_month_once(spark):
    pairs = spark.createDataFrame([(a, b) for a in range(14) for b in range(a + 1, 15)], "a int, b int")
    for row in pairs.select("a", "b", backlog.month_blocks(pairs.a, pairs.b, 14).alias("blocks")).collect():
        covered = [m for b in row.blocks for m in range(b.number * b.size, (b.number + 1) * b.size)]
        assert sorted(covered) == list(range(row.a, row.b)) and len(row.blocks) <= 8


def test_client_history_equals_sorting(spark):
    rng = random.Random(5)
    cases = {f"{i:03}": (rng.choice([None, *(D(2024, 1, 1) + dt.timedelta(hours=7 * k) for k in range(30))]),
                         rng.choice([1, 2, None])) for i in range(90)}
    pairs = [(f"{rng.randrange(95):03}", rng.choice([1, 1, 1, 2, 3]), rng.choice(["0", None])) for _ in range(200)]
    processo = spark.createDataFrame([(c, None, None, at, None, None, None, kind) for c, (at, kind) in cases.items()],
                                     SCHEMAS["processo"])
    found = clients.client_case_history(spark.createDataFrame(pairs, SCHEMAS["processo_cliente"]), processo)
    expected = set()
    for client in (1, 2, 3):
        own = sorted((cases[c][0], c) for c in {c for c, k, _ in pairs if k == client} if c in cases and cases[c][0])
        for n, (at, c) in enumerate(own):
            before = own[n - 1] if n else (None, None)
            same = sum(cases[b][1] == cases[c][1] for _, b in own[:n]) if cases[c][1] else 0
            expected.add((client, c, n + 1, at, before[1], (at - before[0]).days if n else None, same))
    assert {tuple(r) for r in found.collect()} == expected


def test_bag_difference_counts_repeats(spark):
    schema = "a string, b int"
    earlier, later = [("x", 1), ("x", 1), ("y", None), ("z", 2), ("z ", 2)], [("x", 1), ("y", None), ("y", None), ("z", 2), (None, 3)]
    found = report_changes.bag_difference(spark.createDataFrame(earlier, schema), spark.createDataFrame(later, schema))
    assert Counter(map(tuple, found.collect())) == Counter(
        [("removed", "x", 1), ("removed", "z ", 2), ("added", "y", None), ("added", None, 3)])


def test_report_changes_turn_the_earlier_report_into_the_later(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    since = D(2024, 6, 1)

    def report(log):
        return case_routing_report(log, t.processo, t.processo_cliente, t.cliente, t.cep, t.municipio, t.municipio_ba,
                                   t.area, t.usuario, t.codigo_processo, ordered=False)

    log = t.movimento_processo
    earlier = Counter(map(tuple, report(log.where("data_hora < '2024-06-01' or data_hora is null")).collect()))
    later = Counter(map(tuple, report(log).collect()))
    changes = report_changes.report_changes(log, since, report).collect()
    removed = Counter(tuple(r)[1:] for r in changes if r.change == "removed")
    added = Counter(tuple(r)[1:] for r in changes if r.change == "added")
    assert added and removed == earlier - later and added == later - earlier


@pytest.fixture(scope="module")
def fires(spark):
    rng = random.Random(8)
    names = ["SÃO FÉLIX", " BARRA ", "barra", "IRECÊ", "IRECE", "", " ", None]
    rows = [(n, "-12.5", f"-4{n % 9}.25", D(2024, 1, 1) + dt.timedelta(hours=rng.randrange(2000)), rng.choice(names))
            for n in range(120)]
    table = spark.createDataFrame(rows, "id long, lat string, lon string, data timestamp_ntz, municipio string")
    table = table.selectExpr("id", "cast(lat as decimal(10,6)) lat", "cast(id as decimal(10,6)) lon", "data", "municipio")
    cases = [(rng.choice(["SÃO FÉLIX", "BARRA", "IRECÊ", "OTHER"]), f"{i:03}",
              rng.choice([rows[i % 50][3], D(2024, 1, 1) + dt.timedelta(hours=rng.randrange(1800))])) for i in range(60)]
    return table, cases, spark.createDataFrame(cases, "municipality string, processo_id string, data_formacao timestamp_ntz")


def _folded(name):
    return (name or "").strip(" ").upper() or None


def test_fires_and_cases_count_everything_once(fires):
    table, cases, frame = fires
    expected = {}
    for side, pairs in enumerate(([(_folded(r.municipio), r.data) for r in table.collect()], [(c[0], c[2]) for c in cases])):
        for name, at in pairs:
            if name:
                expected.setdefault((name, at.date().replace(day=1)), [0, 0])[side] += 1
    found = fires_and_cases.fires_and_cases(table, frame).collect()
    assert {(r.municipality, r.month): [r.detections, r.cases] for r in found} == expected


def test_next_case_equals_search(fires):
    table, cases, frame = fires
    events = table.selectExpr("lat rep_lat", "lon rep_lon", "data rep_data", "id + 1 members")
    found = {r.members - 1: r for r in fires_and_cases.next_case_after(events, table, frame).collect()}
    rows = table.collect()
    assert len(found) == len(rows)
    for row in rows:
        after = min(((at, case) for name, case, at in cases if name == _folded(row.municipio) and at >= row.data), default=None)
        r = found[row.id]
        assert (r.municipality, r.next_case_at, r.next_case_id) == (_folded(row.municipio), *(after or (None, None)))
        assert r.days_until == ((after[0] - row.data).days if after else None)


def test_located_cases(spark):
    def case(i, municipality, at=D(2024, 1, 1)):
        return f"{i}", None, None, at, municipality, None, None, None

    processo = spark.createDataFrame([case(1, 1), case(2, 2), case(3, None), case(4, 3), case(5, 1, None), case(6, 9)],
                                     SCHEMAS["processo"])
    places = "municipio_id int, uf_id string, municipio string"
    preferred = spark.createDataFrame([(1, "BA", " Barra "), (3, "BA", " ")], places)
    general = spark.createDataFrame([(1, "BA", "Other"), (2, "BA", "Irecê"), (9, "SE", "Aracaju")], places)
    found = fires_and_cases.located_cases(processo, preferred, general).collect()
    assert {(r.processo_id, r.municipality) for r in found} == {("1", "BARRA"), ("2", "IRECÊ")}
