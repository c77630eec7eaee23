import pytest

from strata.plans.audit import TABLE_KEY_AUDIT_SQL, key_violations, table_key_audit
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_key_audit_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(table_key_audit(spark, tables), TABLE_KEY_AUDIT_SQL, tables)


def test_key_violations_counts_each_kind(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),  # exact repeat: repeated, not conflicting
        (2, "b", 20),
        (2, "b", 21),  # same key, different value: conflicting
        (3, "c", None),
        (3, "c", None),  # NULL equals NULL: not conflicting
        (None, "d", 1),  # NULL key column
    ]
    df = spark.createDataFrame(rows, "k INT, k2 STRING, v INT")
    got = key_violations(df, ["k", "k2"], "t").collect()[0].asDict()
    assert got == {"table_name": "t", "null_key_rows": 1, "repeated_keys": 3, "conflicting_keys": 1}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_value_domain_audit_matches_sql(spark, request, which):
    from strata.plans.audit import VALUE_DOMAIN_AUDIT_SQL, value_domain_audit

    tables = request.getfixturevalue(which)
    assert assert_same(value_domain_audit(spark, tables), VALUE_DOMAIN_AUDIT_SQL, tables) == 6


def test_domain_violations_counts_outside_values(spark):
    from strata.plans.audit import domain_violations

    df = spark.createDataFrame([("F",), ("X",), (None,), ("C",)], "pos STRING")
    r = domain_violations(df, "t", {"pos": ["F", "C", "G"]}).collect()[0]
    assert (r.table_name, r.column_name, r.checked_rows, r.outside_domain) == ("t", "pos", 3, 1)
