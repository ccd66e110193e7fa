"""Tests for CSV line and JSON payload parsing. All inputs are synthetic, and most are deliberately malformed."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from blotter.plans.feeds import parse_export_lines, parse_messages
from tests.made_up import make_input_df, message

LINE_OUTCOMES = {
    "id,latitude,longitude,created_at,report_status,updated_at": "header",
    '"id",latitude,longitude,created_at,report_status,updated_at': "bad_id",
    "1,,,,,": "loaded",
    '"1","","","","",""': "loaded",
    "999999999999999999,-99.99999999,999,2024-02-29 23:59:59.999999,x,0001-01-01 00:00:00": "loaded",
    '1,,,,"' + '""a,' * 50_000 + '",': "loaded",
    "": "bad_shape",
    "1,,,,": "bad_shape",
    "1,,,,,,": "bad_shape",
    '1,,,,"open,': "bad_shape",
    '1,,,,a"b,': "bad_shape",
    '1,,,,"a"b,': "bad_shape",
    '1,,,, "a",': "bad_shape",
    ",,,,,": "bad_id",
    " 1,,,,,": "bad_id",
    "-1,x,,y,,": "bad_id",
    "١,,,,,": "bad_id",
    '"1\n",,,,,': "bad_id",
    "1234567890123456789,,,,,": "bad_id",
    "1,100,,y,,": "bad_coordinate",
    "1,,1.123456789,,,": "bad_coordinate",
    "1,+1,,,,": "bad_coordinate",
    "1,1.,,,,": "bad_coordinate",
    "1,1e1,,,,": "bad_coordinate",
    "1,,,2023-02-29 00:00:00,,": "bad_time",
    "1,,,2024-01-01 24:00:00,,": "bad_time",
    "1,,,2024-01-01 23:59:60,,": "bad_time",
    "1,,,0000-01-01 00:00:00,,": "bad_time",
    "1,,,,,2024-01-01T00:00:00": "bad_time",
    "1,,,,,2024-01-01 00:00:00.1234567": "bad_time",
}

BAD_JSON = [
    None,
    "",
    "null",
    '"text"',
    "[{}]",
    "{",
    "{} x",
    "{}{}",
    "{},{}",
    '{},"a":1',
    "{}}",
    "{}]",
    "{'category':'a'}",
    '{category:"a"}',
    '{"category":"a",}',
    '{"category":"a\nb"}',
    '{"category":"\\x"}',
    '{"severity":01}',
    '{"severity":+1}',
    '{"other":NaN}',
    "{/* note */}",
]
BAD_CATEGORIES = ["1", "true", "[]", "{}"]
BAD_SEVERITIES = [
    '"3"',
    "3.0",
    "3e0",
    "2147483648",
    "-2147483649",
    "1" + "0" * 50,
    "true",
    "[3]",
]
ACCEPTED_PAYLOADS = {
    "{}": (None, None),
    ' \t{ "category" : null , "severity" : null }\r\n': (None, None),
    '{"Category":1,"SEVERITY":"x","meta":{"category":1,"severity":"x"}}': (None, None),
    '{"severity":-2147483648,"category":" null "}': (" null ", -(2**31)),
    '{"c\\u0061tegory":"\\ud83d\\udd25\\n\\"","severity":-0}': ('🔥\n"', 0),
    '{"category":"","severity":10,"big":1e999}': ("", 10),
}


def parse_lines(spark, lines):
    rows = [
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(lines)
    ]
    return parse_export_lines(
        make_input_df(spark, "report_export_lines", rows)
    ).collect()


def test_line_outcomes(spark):
    assert {
        row.line_text: row.outcome for row in parse_lines(spark, LINE_OUTCOMES)
    } == LINE_OUTCOMES


def test_only_loaded_lines_have_parsed_values(spark):
    valid_row, invalid_row = parse_lines(
        spark,
        [
            '007,-0.5,"36.1",2024-01-02 03:04:05.25," a, ""b"" ",',
            "7,1,2,soon,complete,",
        ],
    )
    assert valid_row[-6:] == (
        7,
        Decimal("-0.5"),
        Decimal("36.1"),
        datetime(2024, 1, 2, 3, 4, 5, 250_000),
        ' a, "b" ',
        None,
    )
    assert invalid_row[-6:] == (None,) * 6


def test_message_outcomes(spark):
    expected = {
        **{payload: ("bad_json", None, None) for payload in BAD_JSON},
        **{
            f'{{"category":{value},"severity":"x"}}': ("bad_category", None, None)
            for value in BAD_CATEGORIES
        },
        **{
            f'{{"category":"a","severity":{value}}}': ("bad_severity", None, None)
            for value in BAD_SEVERITIES
        },
        **{
            payload: ("accepted", *values)
            for payload, values in ACCEPTED_PAYLOADS.items()
        },
    }
    parsed_df = parse_messages(
        make_input_df(
            spark, "analysis_messages", [message(*args) for args in enumerate(expected)]
        )
    )
    assert {
        row.payload: (row.outcome, row.category, row.severity)
        for row in parsed_df.collect()
    } == expected
