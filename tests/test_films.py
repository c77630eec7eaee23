"""Similar sets against all pairs, and the jobs on films and routes."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from strata.operators.set_similarity import similar_sets
from strata.plans import films


@pytest.mark.parametrize("least", [Fraction(1, 5), Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_no_similar_pair_is_missed(spark, least):
    rng = random.Random(4)
    sets = {f"s{i:02d}": {min(int(rng.expovariate(0.1)), 40) for _ in range(rng.choice([1, 2, 5, 6, 12]))} for i in range(90)}
    rows = [(owner, m) for owner, members in sets.items() for m in members]
    got = similar_sets(spark.createDataFrame(rows, "owner string, m int"), "owner", "m", least).collect()
    want = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= least
    }
    assert {tuple(r)[:4] for r in got} == want and len(got) == len(want)
