"""Feed-manifest queries against their expected-result SQL."""

import pytest

from brasa.operators.sql import load
from brasa.plans import hotspot_jobs
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["zip_member_resolve", "pending_periods", "csv_encoding_detect",
                                  "feed_header_validate", "file_load_status"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    assert_same(getattr(hotspot_jobs, name)(spark, base), load(name), base)
