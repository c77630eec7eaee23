import pytest

from strata.plans.customers import CUSTOMER_TIER_HISTORY_SQL, customer_tier_history
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_customer_tier_history_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    df = customer_tier_history(spark, tables)
    assert df.columns == ["custkey", "tier", "is_active", "start_year", "end_year", "as_of_year"]
    assert assert_same(df, CUSTOMER_TIER_HISTORY_SQL, tables) > 0
