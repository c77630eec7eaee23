"""Properties checked against brute force on generated inputs."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from strata.operators.scd import scd2_from_activity

AS_OF = 8

facts_strategy = st.dictionaries(
    keys=st.sampled_from(["a", "b", "c"]),
    values=st.dictionaries(st.integers(1, AS_OF), st.sampled_from(["A", "B", None]), min_size=1, max_size=6),
    min_size=1,
)


def brute_force_runs(facts):
    runs = []
    for key, by_period in facts.items():
        first = min(by_period)
        rows = []
        last_value = None
        for p in range(first, AS_OF + 1):
            if p in by_period:
                last_value = by_period[p]
                rows.append((last_value, True, p))
            else:
                rows.append((last_value, False, p))
        start = rows[0]
        prev = rows[0]
        for row in rows[1:] + [None]:
            if row is None or row[:2] != prev[:2]:
                runs.append((key, prev[0], prev[1], start[2], prev[2]))
                start = row
            prev = row if row is not None else prev
    return sorted(runs, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=facts_strategy)
def test_scd_from_activity_matches_brute_force(spark, facts):
    rows = [(k, p, v) for k, by_p in facts.items() for p, v in by_p.items()]
    df = spark.createDataFrame(rows, "k STRING, p INT, v STRING")
    got = scd2_from_activity(df, ["k"], "p", ["v"], AS_OF).collect()
    runs = sorted(((r.k, r.v, r.is_active, r.start, r.end) for r in got), key=repr)
    assert runs == brute_force_runs(facts)
    # Runs of a key never overlap and cover every period from its first one.
    for key, by_p in facts.items():
        spans = sorted((s, e) for k, _, _, s, e in runs if k == key)
        assert spans[0][0] == min(by_p) and spans[-1][1] == AS_OF
        assert all(a[1] + 1 == b[0] for a, b in zip(spans, spans[1:]))
