"""Every job over landed rows against its expected-result SQL, at two scales."""

import pytest

from tests.oracle import assert_same
from tripwright.plans import landed, landed_sql


@pytest.mark.parametrize("name", ["clean_trips", "engineer_features", "numeric_stats", "top_values", "box_stats",
                                  "histogram", "validate_trips", "categorical_stats", "uniqueness"])
def test_matches_expected_sql_odd_rows(spark, data_root, name):
    d = str(data_root.parent / "odd") if (data_root.parent / "odd").exists() else str(data_root / "odd")
    sql = getattr(landed_sql, name.upper())
    assert_same(getattr(landed, name)(spark, d), sql, d, rel=1e-9, abs_=1e-9)
