"""Parsing and typing of raw lines. The broken lines are made up for the tests."""

from __future__ import annotations

import json
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import generate_all_strings, make_lines_df, collect_tuples
from threadmill import COMMENTS, SUBMISSIONS
from threadmill.analytics.profiles import field_type_profile, key_drift, key_profile
from threadmill.functions.json_text import extract_raw_value, is_single_json_value
from threadmill.operators.cleaning import (
    MissingFieldsError,
    clean_lines,
    clean_strictly,
)
from threadmill.operators.normalizing import parse_and_normalize
from threadmill.operators.parsing import parse_records
from threadmill.plans.validate import find_invalid_lines

EXPECTED_OUTCOMES = {
    "{}": "record",
    ' \t{"id":"a"}\r': "record",
    '{"media":{"a":1,"a":2}}': "record",
    "": "blank",
    " \t\r": "blank",
    "\u00a0": "rejected",
    "null": "rejected",
    '""': "rejected",
    '[{"id":"a"}]': "rejected",
    '{"id":': "rejected",
    '{"id":"a"} x': "rejected",
    '{"id":"a"}{"id":"b"}': "rejected",
    '{"id":"a"},{"id":"b"}': "rejected",
    '{"id":"a"},{}]}': "rejected",
    '{"id":"a"}],"x":[1': "rejected",
    '{"id":"a",}': "rejected",
    "{'id':'a'}": "rejected",
    '{"other":NaN}': "rejected",
    '{"other":"\\x"}': "rejected",
}

# Each case is a JSON value followed by its expected text, integer, real and flag conversions.
CONVERSION_CASES = [
    ("5", "5", 5, 5.0, True),
    ("5.0", "5.0", 5, 5.0, True),
    ("-5.9", "-5.9", -5, -5.9, True),
    ("0.0", "0.0", 0, 0.0, False),
    ('"007"', "007", 7, 7.0, None),
    ('"5.5"', "5.5", None, None, None),
    ('" 5"', " 5", None, None, None),
    ('"true"', "true", None, None, None),
    ("true", "true", 1, 1.0, True),
    ("false", "false", 0, 0.0, False),
    ("null", None, None, None, None),
    ("[1, 2]", "[1,2]", None, None, None),
    ("12345678.5", "12345678.5", 12345678, 12345678.5, True),
    ("9223372036854775807", "9223372036854775807", 2**63 - 1, 2.0**63, True),
    ("9223372036854775808", "9223372036854775808", None, 2.0**63, True),
]


def test_only_a_single_json_object_is_a_record(spark):
    parsed_df = parse_records(
        make_lines_df(spark, EXPECTED_OUTCOMES), SUBMISSIONS.field_names
    )
    assert dict(collect_tuples(parsed_df, "json_line", "outcome")) == EXPECTED_OUTCOMES


def test_validity_of_mutated_lines_matches_python_json_parser(spark):
    valid_line = '{"id":"a","x":[1,{"y":"\\n"}],"score":-2.5}'
    edits = product(
        range(len(valid_line) + 1),
        (0, 1, 3, 99),
        ["", *generate_all_strings('{}[]",:\\ 0e', 2)],
    )
    lines = [
        valid_line[:pos] + inserted + valid_line[pos + num_removed :]
        for pos, num_removed, inserted in edits
    ]

    def is_record(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    parsed_df = parse_records(make_lines_df(spark, lines), ["id", "score"])
    accepted = {
        row.json_line for row in parsed_df.where("outcome = 'record'").collect()
    }
    assert accepted == set(filter(is_record, lines))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_values_are_cast_to_field_type(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    lines = [
        f'{{"title":{v},"score":{v},"ups":{v},"is_self":{v}}}'
        for v, *_ in CONVERSION_CASES
    ]
    cleaned_df = clean_lines(make_lines_df(spark, lines), SUBMISSIONS)
    assert collect_tuples(cleaned_df, "title", "score", "ups", "is_self") == [
        row[1:] for row in CONVERSION_CASES
    ]


def test_matches_only_exact_top_level_keys_and_keeps_last_duplicate(spark):
    line = (
        '{"id":"a","Score":1,"x":{"author":"n"},"\\u0062ody":"é","id":"b","ups":1e999}'
    )
    cleaned_df = clean_lines(make_lines_df(spark, [line]), COMMENTS)
    assert collect_tuples(cleaned_df, "id", "score", "author", "body", "ups") == [
        ("b", None, None, "é", None)
    ]


def test_media_is_canonical_json(spark):
    lines = [
        '{"media": {"b": [{"z": 1, "y": "\\u00e9"}], "a": null}}',
        '{"media":false}',
        "{}",
    ]
    assert collect_tuples(
        clean_lines(make_lines_df(spark, lines), SUBMISSIONS), "media"
    ) == [
        ('{"a":null,"b":[{"y":"é","z":1}]}',),
        ("false",),
        (None,),
    ]


def test_cleaning_and_normalization_return_same_text_regardless_of_key_order(spark):
    values = ['{"b":1,"a":{"y":2,"x":3}}', '{"a": {"x":3,"y":2}, "b":1}', "12345678.5"]
    raw_df = make_lines_df(spark, [f'{{"body":{value}}}' for value in values])
    expected = [('{"a":{"x":3,"y":2},"b":1}',)] * 2 + [("12345678.5",)]
    assert collect_tuples(clean_lines(raw_df, COMMENTS), "body") == expected
    assert collect_tuples(parse_and_normalize(raw_df, COMMENTS), "body") == expected


def test_media_preserves_numeric_literals(spark):
    numbers = f"[1.0,1e2,-0.50,{'7' * 45},true]"
    lines = [
        f'{{"x":{{"media":1}},"media": {{"b": {numbers}, "a": "5 \\" 6"}}}}',
        '{"media":0e0}',
    ]
    expected = f'{{"a":"5 \\" 6","b":{numbers}}}'
    raw_df = make_lines_df(spark, lines)
    assert collect_tuples(clean_lines(raw_df, SUBMISSIONS), "media") == [
        (expected,),
        ("0e0",),
    ]
    assert collect_tuples(parse_and_normalize(raw_df, SUBMISSIONS), "media") == [
        (expected,),
        ("unknown",),
    ]


@pytest.mark.parametrize("depth", [1, 25, 200])
def test_media_is_unaffected_by_nesting_depth_key_order_and_escaping(spark, depth):
    nested_json = '[{"media":' * depth + "1.50" + "}]" * depth
    media = f'{{"a":1.0,"b":{nested_json}}}'
    lines = [
        f'{{"x":{nested_json},"media":{media}}}',
        f'{{"media":{media},"x":{nested_json}}}',
        f'{{"\\u006Ded\\u0069a" : {{"b": {nested_json}, "a": 1.0}} }}',
        f'{{"media":{media.replace("1.0", "1.00")},"title":"\\"media\\":[","media":{media}}}',
    ]
    raw_df = make_lines_df(spark, lines)
    assert collect_tuples(clean_lines(raw_df, SUBMISSIONS), "media") == [(media,)] * 4
    assert (
        collect_tuples(parse_and_normalize(raw_df, SUBMISSIONS), "media")
        == [(media,)] * 4
    )


def test_extract_raw_value_finds_value_boundaries_in_random_json(spark):
    rng = random.Random(0)
    keys = ['"media"', '"medi\\u0061"', '"Media"', '"media "', '"a\\"media"', '""']
    scalars = [
        *keys,
        "-1.0e+2",
        "true",
        "null",
        '"}]\\\\"',
        '"😀 \\"media\\": {["',
        "{}",
        "[ ]",
    ]

    def random_ws():
        return rng.choice(["", "", " ", "\t\r"])

    def random_members(depth):
        return [
            (rng.choice(keys), random_value(depth)) for _ in range(rng.randrange(5))
        ]

    def serialize_object(pairs):
        return (
            "{"
            + ",".join(
                f"{random_ws()}{k}{random_ws()}:{random_ws()}{v}{random_ws()}"
                for k, v in pairs
            )
            + "}"
        )

    def random_value(depth):
        if not depth or rng.random() < 0.4:
            return rng.choice(scalars)
        members = random_members(depth - 1)
        return rng.choice(
            [serialize_object(members), f"[{','.join(value for _, value in members)}]"]
        )

    records = [random_members(4) for _ in range(1_500)]
    actual_df = parse_records(
        make_lines_df(spark, map(serialize_object, records)), ["media"]
    ).select(extract_raw_value(F.col("json_line"), "media", F.col("media")))
    last_values = [
        {json.loads(key): value for key, value in pairs}.get("media")
        for pairs in records
    ]
    assert [row[0] for row in actual_df.collect()] == [
        None if value == "null" else value for value in last_values
    ]


def test_rejects_trailing_content_after_deeply_nested_value(spark):
    nested_json = "[" * 60 + "]" * 60
    cases = {
        nested_json: True,
        f" {nested_json} ": True,
        f"{nested_json},0] x": False,
        f"{nested_json},1": False,
        "": False,
    }
    assert (
        dict(
            collect_tuples(
                make_lines_df(spark, cases),
                "json_line",
                is_single_json_value(F.col("json_line")),
            )
        )
        == cases
    )


def test_large_number_type_is_inferred_from_literal_syntax(spark):
    line = f'{{"{"1" * 30}":{"9" * 40},"b":{"9" * 20}.0}}'
    actual = collect_tuples(
        field_type_profile(make_lines_df(spark, [line])), "json_key", "json_type"
    )
    assert sorted(actual) == [("1" * 30, "integer"), ("b", "float")]


def test_strict_cleaning_reports_fields_missing_from_all_records(spark):
    all_null_line = json.dumps(dict.fromkeys(COMMENTS.field_names[2:]))
    with pytest.raises(MissingFieldsError) as exc_info:
        clean_strictly(make_lines_df(spark, [all_null_line]), COMMENTS)
    assert exc_info.value.field_names == ["author", "subreddit"]

    complete_df = make_lines_df(
        spark, [all_null_line, '{"author":"a","subreddit":null}']
    )
    assert clean_strictly(complete_df, COMMENTS).count() == 2


def test_null_flags_and_empty_media_of_posts_get_defaults(spark):
    null_record = dict.fromkeys(SUBMISSIONS.field_names)
    lines = [
        json.dumps(null_record | {"media": media})
        for media in (None, [], {}, "", 0, 0.0, False)
    ]
    normalized_df = parse_and_normalize(make_lines_df(spark, lines), SUBMISSIONS)
    columns = ("is_self", "over_18", "edited", "stickied", "media", "title", "score")
    assert set(collect_tuples(normalized_df, *columns)) == {
        (0, 0, -1, -1, "unknown", None, None)
    }


def test_profiles_count_duplicate_key_once_using_last_value(spark):
    lines = ['{"a":1,"b":5.0,"a":"x"}', '{"b":99999999999999999999}', "{}", "oops"]
    assert sorted(collect_tuples(key_profile(make_lines_df(spark, lines)))) == [
        ("a", 1, 1 / 3),
        ("b", 2, 2 / 3),
    ]
    assert sorted(collect_tuples(field_type_profile(make_lines_df(spark, lines)))) == [
        ("a", "string", 1, 1),
        ("b", "float", 1, 1),
        ("b", "integer", 1, 2),
    ]


def test_key_drift_skips_months_without_records(spark):
    lines = [
        '{"created_utc":1,"old":null}',
        '{"created_utc":1,"created_utc":"7776000","new":1}',
        '{"created_utc":true,"never":1}',
    ]
    assert sorted(collect_tuples(key_drift(make_lines_df(spark, lines)))) == [
        ("1970-04", "new", "added", 1),
        ("1970-04", "old", "dropped", 1),
    ]


def test_validation_reports_first_problem_per_line(spark):
    expected_problems = {
        "\n": "blank",
        "[]": "malformed",
        '{"id":7}': "no_id",
        '{"id":"a","created_utc":true,"score":"x"}': "bad_time",
        '{"id":"a","created_utc":4294967296}': "bad_time",
        '{"id":"a","created_utc":"5","score":false}': "bad_score",
    }
    valid_lines = [
        '{"id":"a","created_utc":5.5,"score":null}',
        '{"id":"a","created_utc":1,"score":1e40}',
    ]
    invalid_df = find_invalid_lines(
        make_lines_df(spark, [*expected_problems, *valid_lines])
    )
    assert dict(collect_tuples(invalid_df, "json_line", "problem")) == expected_problems
