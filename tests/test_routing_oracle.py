"""Routing branches and report against their expected-result SQL at a small scale."""

import pytest

from brasa.operators import routing
from brasa.operators.sql import load
from brasa.sources.tables import Tables
from tests.compare import assert_same


@pytest.fixture(scope="module")
def t(spark, sf):
    return Tables(spark, sf)


def test_first_arrival_per_area(t, sf):
    assert_same(routing.first_arrival_per_area(t.movimento_processo), load("first_arrival_per_area"), sf)


def test_current_status(t, sf):
    df = routing.current_status(t.movimento_processo, t.usuario, t.area, t.codigo_processo)
    assert_same(df, load("current_status"), sf)


def test_client_pick(t, sf):
    df = routing.client_pick(t.processo_cliente, t.cliente, t.cep, t.municipio)
    assert_same(df, load("client_pick"), sf)


def test_previous_status(t, sf):
    df = routing.previous_status(t.movimento_processo, t.usuario, t.area, t.codigo_processo)
    assert_same(df, load("previous_status"), sf)


def test_case_municipality(t, sf):
    df = routing.case_municipality(t.processo, t.municipio_ba, t.municipio)
    assert_same(df, load("case_municipality"), sf)
