"""Types of text columns and fields of JSON messages, found from the data. All messages are made up."""

from collections import Counter, defaultdict

import pytest

from strata.operators.json_fields import fields_of, json_fields
from strata.operators.text_types import class_counts, fitting_types
from strata.plans.audit import TEXT_COLUMN_TYPES_SQL, event_message_fields, text_column_types
from tests.oracle import assert_same

MESSAGES = [
    '{"a":{"b":["x"]}}', '{"a":1}', ' \t\r\n{"a":1} ', '{"a":1} {"b":2}', '{"a":1}x', '{"a":1}}', '{"a":1}]', '{"a":1},"b":2',
    '{"a":1},{"b":2}', '{"a":1,"a":2}', '{"\\u0061":1,"a":2}', '{"a":{"b":1,"b":2}}', '{"a":NaN}', "{'a':1}", '{"a":01}',
    '{"a":1.0}', '{"a":1.5}', '{"a":1e2}', '{"a":-0}', '{"a":12345678901234567890}', f'{{"a":{"9" * 50}}}',
    '{"a":12345678901234567890.0}', '{"a b":1}', '{"a: BIGINT, b":1,"c":2}', '{"a":null,"b":{"c":{}}}', '{"a":[[1],[],{"b":null}]}',
    '{"DECIMAL(1,2)":1.25,"b":true}', '{"a`b":1}', '{"\\ud800":"1.0"}', "{}", "[1]", "1", "", None, "﻿{}", '{"a":1} ',
]


def test_each_message_is_read_as_described():
    assert fields_of(MESSAGES[0]) == {
        (): {"object"}, ("a",): {"object"}, ("a", "b"): {"array"}, ("a", "b", None): {"string"},
    }
    assert fields_of('{"n":[1,1.0,1e3]}')["n", None] == {"integer", "decimal"}
    assert all(fields_of(m) is None for m in MESSAGES[3:15])


def test_fields_by_shape_equal_fields_of_every_message(spark):
    messages = spark.createDataFrame([(m,) for m in MESSAGES * 2], "value string")
    count, types = Counter(), defaultdict(set)
    for message in MESSAGES * 2:
        for path, kinds in (fields_of(message) or {}).items():
            count[path] += 1
            types[path] |= kinds
    got = {tuple(r.path): (r.types, r.messages) for r in json_fields(messages, "value").collect()}
    assert got == {path: (sorted(types[path]), n) for path, n in count.items()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fields_of_the_topic(spark, request, which):
    tables = request.getfixturevalue(which)
    values = [r.value for r in spark.read.parquet(f"{tables}/event_messages.parquet").select("value").collect()]
    read = [f for f in map(fields_of, values) if f is not None]
    count = Counter(path for fields in read for path in fields)
    got = {tuple(r.path): (r.messages, r.share) for r in event_message_fields(spark, tables).collect()}
    assert got == {path: (n, n / len(read)) for path, n in count.items() if path}


def test_text_column_types_match_sql(spark, odd_dir):
    assert assert_same(text_column_types(spark, odd_dir), TEXT_COLUMN_TYPES_SQL, odd_dir) > 50


@pytest.mark.parametrize(
    ("values", "lossless", "main", "misfits"),
    [
        (["1", "-2", None], "INT", "INT", 0),
        (["1", "2147483648"], "BIGINT", "BIGINT", 0),
        (["1", "2147483648", "1" * 38], "DECIMAL(38,0)", "DECIMAL(38,0)", 0),
        (["1", "2", "007"], "STRING", "INT", 1),
        (["1", "007"], "STRING", "STRING", 0),
        (["1.0", "-0.5"], "DECIMAL(38,1)", "DECIMAL(38,1)", 0),
        (["1.0", "2.55", "3.5"], "STRING", "DECIMAL(38,1)", 1),
        (["-0", "+7", " 7", "7\n", "1e5", ".5", "5.", "-0.0", "", "1" * 39, "1." + "1" * 38], "STRING", "STRING", 0),
        (["0." + "0" * 37 + "1"], "DECIMAL(38,38)", "DECIMAL(38,38)", 0),
        (["true", "false"], "BOOLEAN", "BOOLEAN", 0),
        (["2020-02-29", "2020-02-30", "2021-01-01"], "STRING", "DATE yyyy-MM-dd", 1),
        (["02/29/2020"], "DATE MM/dd/yyyy", "DATE MM/dd/yyyy", 0),
        (["2020-02-29T23:59:59.000Z"], *["TIMESTAMP yyyy-MM-ddTHH:mm:ss.SSSZ"] * 2, 0),
        (["02/29/2020 12:00:00 AM"], *["TIMESTAMP MM/dd/yyyy hh:mm:ss AM/PM"] * 2, 0),
        (["2020-02-29T24:00:00.000Z", "02/29/2020 00:00:00 AM", "02/29/2020 01:00:00 am"], "STRING", "STRING", 0),
        ([None, None], None, None, 0),
    ],
)
def test_types_of_values(spark, values, lossless, main, misfits):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    columns = spark.createDataFrame([("t", "v")], "table_name string, column_name string")
    row = fitting_types(columns, class_counts(df, "t")).first()
    assert tuple(row) == ("t", "v", lossless, main, misfits)
