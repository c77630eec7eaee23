"""As-of joins against a plain search, and the jobs that use them."""

import random

import pytest

from strata.operators.asof import asof_join
from strata.plans.fire_calls import PREVIOUS_NEIGHBORHOOD_CALL_SQL, previous_neighborhood_call
from strata.plans.visitors import ANONYMOUS_HIT_ATTRIBUTION_SQL, anonymous_hit_attribution
from tests.oracle import assert_same


@pytest.mark.parametrize("strict", [True, False])
def test_latest_earlier_row_is_found_over_all_spans(spark, strict):
    rng = random.Random(3)
    left = [(i, rng.choice(["a", "b", "", None]), rng.choice([None, *range(-20, 200)])) for i in range(300)]
    right = sorted({(k, t): t * 10 for k in ("a", "", None) for t in rng.sample(range(-20, 200), 12)}.items(), key=str)
    right = [(k, t, v if t % 2 else None) for (k, t), v in right] + [("b", 199, 1)]
    got = asof_join(
        spark.createDataFrame(left, "id int, k string, t long"), spark.createDataFrame(right, "k string, t long, v int"),
        by="k", time="t", take="v", strict=strict, span=25,
    )
    want = []
    for i, k, t in left:
        known = [] if k is None or t is None else [(u, v) for j, u, v in right if j == k and (u < t or (u == t and not strict))]
        want.append((i, k, t, max(known, key=lambda r: r[0])[1] if known else None))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(previous_neighborhood_call(spark, tables), PREVIOUS_NEIGHBORHOOD_CALL_SQL, tables)
    assert_same(anonymous_hit_attribution(spark, tables), ANONYMOUS_HIT_ATTRIBUTION_SQL, tables)
