"""Tests for JSON and numeric parsing against known values and Python's parser. Malformed inputs are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tarnflow.functions.documents import is_object, extract_json_keys
from tarnflow.functions.hashing import row_digest
from tarnflow.functions.numbers import rounded_ratio
from tarnflow.operators.columns import cast_columns, flatten_json_columns


def flatten_values(spark, values, data_type):
    json_df = spark.createDataFrame(
        [(f'{{"key": {value}}}',) for value in values], "doc string"
    )
    return [
        row.doc_key
        for row in flatten_json_columns(json_df, {"doc": {"key": data_type}}).collect()
    ]


def test_integers_round_half_away_from_zero(spark):
    cases = {
        "12.5": 13,
        "-12.5": -13,
        "12.4999999": 12,
        "1e3": 1000,
        '" 7 "': 7,
        '"+1E+2"': 100,
        '".5"': 1,
    }
    cases |= {
        "2147483647.4": 2147483647,
        '"1e-400"': 0,
        '"0e99"': 0,
        f'"{"0" * 50}1"': 1,
        f'"1.{"0" * 50}1"': 1,
    }
    cases |= {'"1e-99999999"': 0, '"1e00002"': 100}
    assert flatten_values(spark, cases, "int") == list(cases.values())


def test_invalid_or_overflowing_numbers_become_null(spark):
    values = [
        "2147483647.5",
        "3e9",
        "1e999",
        '"1e999999999"',
        '"NaN"',
        '"1,5"',
        '"0x1F"',
        '"7d"',
        '"\\t7"',
        '"٧"',
    ]
    values += ['""', "true", "null", "[1]"]
    assert flatten_values(spark, values, "int") == [None] * len(values)


def test_decimals_round_to_two_places(spark):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1e2": "100",
        "99999999.99": "99999999.99",
        "99999999.995": None,
    }
    assert flatten_values(spark, cases, "decimal(10,2)") == [
        text and Decimal(text) for text in cases.values()
    ]


def test_strings_are_unescaped_and_other_values_become_compact_json(spark):
    cases = {
        '" a\\u00e9\\n"': " aé\n",
        '""': "",
        '"null"': "null",
        "null": None,
        "7": "7",
        "false": "false",
    }
    cases |= {
        '{"z": 1, "a": [true, "é"]}': '{"z":1,"a":[true,"é"]}',
        f'"{"x" * 70_000}"': "x" * 70_000,
    }
    assert flatten_values(spark, cases, "string") == list(cases.values())


def test_unquoted_numbers_preserve_precision(spark):
    assert flatten_values(
        spark, ["12.49999999999999999", "1249999999999999999e-17"], "int"
    ) == [12, 12]
    assert flatten_values(spark, ["1.00499999999999999999"], "decimal(10,2)") == [
        Decimal("1.00")
    ]
    values = [
        "12345678.5",
        "1e400",
        "-0.0001",
        '["a, 1e3, \\"",1e400,{"b":0.123456789012345678901}]',
    ]
    assert flatten_values(spark, values, "string") == values
    long_fragment = (
        '1e400, "trace": "' + "é, 1e3," * 20_000 + '", "n": [' + "1, " * 20_000 + "1e3]"
    )
    assert flatten_values(spark, [long_fragment], "string") == ["1e400"]


def parse_json_object(text):
    try:
        parsed = json.loads(text)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def make_malformed_documents():
    rng = random.Random(1)
    valid = '{"key": "a", "n": [1, {"key": "b"}], "KEY": null, "key": "a"}'
    docs = [None, f"[{valid}]", f"{valid},{valid}", f" {valid}\n"]
    docs += [
        f"{valid},null]}}",
        f'{valid},null],"pair0":[{valid}',
        f'{valid}],"p":[{valid}',
        f'{valid},{{}}],"x":[1',
    ]
    docs += ['{1e3: "a"}', '{"key": 01e3}', '{"key": "a", 1e3}']
    docs += [
        fragment
        for offset in range(len(valid) + 1)
        for fragment in (valid[:offset], valid[offset:])
    ]
    for _ in range(2000):
        offset = rng.randrange(len(valid) + 1)
        docs.append(
            valid[:offset] + rng.choice([*"\"'}], \\\t0", ""]) + valid[offset + 1 :]
        )
    return docs


def test_only_well_formed_json_objects_are_parsed(spark):
    json_df = spark.createDataFrame(
        [(text, text) for text in make_malformed_documents()], "text string, doc string"
    )
    annotated_df = json_df.withColumns(
        {"is_object": is_object("text"), "keys": extract_json_keys("text")}
    )
    for row in flatten_json_columns(annotated_df, {"doc": {"key": "string"}}).collect():
        parsed = parse_json_object(row.text)
        expected = (
            (False, None, None)
            if parsed is None
            else (True, list(parsed), parsed.get("key"))
        )
        assert (row.is_object, row["keys"], row.doc_key) == expected, row.text


def test_malformed_json_columns_are_parsed_independently(spark):
    docs = make_malformed_documents()[:150]
    pairs_df = spark.createDataFrame(
        [(a, b, a, b) for a in docs for b in docs], ["x", "y", "a", "b"]
    )
    for row in flatten_json_columns(
        pairs_df, {"a": {"key": "string"}, "b": {"key": "string"}}
    ).collect():
        assert [row.a_key, row.b_key] == [
            (parse_json_object(text) or {}).get("key") for text in (row.x, row.y)
        ], row


def test_cast_columns_is_strict(spark):
    df = spark.createDataFrame([("5000000000",), (None,)], "id string")
    assert [row.id for row in cast_columns(df, {"id": "bigint"}).collect()] == [
        5_000_000_000,
        None,
    ]
    with pytest.raises(Exception, match="id is not a valid int"):
        cast_columns(df, {"id": "int"}).collect()


def test_rounded_ratio_rounds_exact_quotient(spark):
    totals_df = spark.sql(
        "VALUES (2.01, 2), (-2.01, 2), (1.00, 3), (NULL, 0) AS sums (total, events)"
    )
    assert [
        mean
        for (mean,) in totals_df.select(
            rounded_ratio(col("total"), col("events"))
        ).collect()
    ] == [
        1.01,
        -1.01,
        0.33,
        None,
    ]


def test_row_digest_distinguishes_similar_rows(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("a:1", "b"),
        ("a", "1:b"),
        (None, None),
        ("-1", None),
    ]
    assert spark.createDataFrame(pairs, "x string, y string").select(
        row_digest("xy")
    ).distinct().count() == len(pairs)
