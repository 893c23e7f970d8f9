"""Tests for strict parsing of values, CSV lines and JSON. All malformed input is synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from loadbay.functions.csv_text import csv_fields
from loadbay.functions.json_text import (
    get_json_member,
    cast_json_value,
    with_json_object,
)
from loadbay.functions.periods import hour_start, whole_seconds_between
from loadbay.functions.values import inferred_type, parse_value

PARSEABLE_VALUES = {
    "int": {"007": 7, "-5": -5, "2147483647": 2**31 - 1},
    "decimal(5,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "3": Decimal(3),
    },
    "double": {"0.25": 0.25, "-7": -7.0},
    "date": {"2020-02-29": date(2020, 2, 29)},
    "timestamp_ntz": {"2021-03-14T02:30:00.000001": datetime(2021, 3, 14, 2, 30, 0, 1)},
    "boolean": {"TRUE": True, "fAlse": False},
}
UNPARSEABLE_VALUES = {
    "int": ["2147483648", "+5", " 5", "5\n", "5.0", "55 mph", "٣", ""],
    "decimal(5,2)": ["999.995", "1e2", ".5", "5."],
    "double": ["NaN", "Infinity", "5d", "1e3"],
    "date": [
        "2019-02-29",
        "2018-13-40",
        "2018-1-5",
        "2018",
        "0000-01-01",
        "2018-01-05T00:00:00",
    ],
    "timestamp_ntz": [
        "2021-01-01 10:00:00",
        "2021-01-01T24:00:00",
        "2021-01-01T10:00:00Z",
    ],
    "boolean": ["yes", "1", "t", "true "],
}


@pytest.mark.parametrize("type_name", PARSEABLE_VALUES)
def test_parse_value_accepts_only_strict_formats(frame, type_name):
    expected = PARSEABLE_VALUES[type_name] | dict.fromkeys(
        UNPARSEABLE_VALUES[type_name]
    )
    text_df = frame([(text,) for text in expected], "text string")
    parsed_df = text_df.select(
        "text", parse_value(col("text"), DataType.fromDDL(type_name))
    )
    assert dict(parsed_df.collect()) == expected


def test_infers_first_type_matching_all_values(frame):
    cases = [
        (["00501", "-2147483648", None], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", "9223372036854775808"], "decimal"),
        (["9" * 39], "double"),
        (["1", "1.5"], "double"),
        (["2020-02-29"], "date"),
        (["2020-02-29", "2020-02-29T10:00:00"], "timestamp"),
        (["2020-02-29", "2020-02-30"], "string"),
        (["True", "FALSE"], "boolean"),
        (["1", "true"], "string"),
        (["1", " 2"], "string"),
        (["10:30:00"], "string"),
        ([None], "string"),
    ]
    rows = [(i, text) for i, (texts, _) in enumerate(cases) for text in texts]
    result_df = (
        frame(rows, "no int, text string").groupBy("no").agg(inferred_type(col("text")))
    )
    assert dict(result_df.collect()) == {
        i: type_name for i, (_, type_name) in enumerate(cases)
    }


def test_csv_fields_matches_stdlib_reader(frame):
    rng = random.Random(1)
    lines = ['a"b,c\\', 'a,"' + 'x"",' * 100_000 + '"']
    for _ in range(2000):
        fields = [
            "".join(rng.choices('",\\ \té🚕', k=rng.randrange(4))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            fields[: rng.randint(1, 4)]
        )
        lines.append(buffer.getvalue())
    csv.field_size_limit(10**6)
    lines_df = frame([(line,) for line in lines], "line string")
    actual = dict(lines_df.select("line", csv_fields(col("line"))).collect())
    assert actual == dict(zip(lines, csv.reader(lines)))


def test_with_json_object_accepts_only_a_single_well_formed_object(frame):
    valid = ["{}", ' {"a": [1, {"b": null}]}\t', '{"a": 1, "a": 2}']
    invalid = [
        "",
        "503",
        "[{}]",
        '"{}"',
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
    ]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a": "\t"}']
    lines_df = frame([(line,) for line in valid + invalid], "line string")
    parsed_df = with_json_object(lines_df, "document", col("line")).filter(
        "document IS NOT NULL"
    )
    assert sorted(row.line for row in parsed_df.select("line").collect()) == sorted(
        valid
    )


@pytest.mark.parametrize(
    ("type_name", "expected"),
    [
        ("string", {'"\\u00e9 "': "é ", '""': "", "5": None, "null": None, "{}": None}),
        (
            "int",
            {
                "5": 5,
                "5.0": None,
                "1e2": None,
                '"5"': None,
                "2147483648": None,
                "true": None,
            },
        ),
        (
            "decimal(4,2)",
            {"1.005": Decimal("1.01"), "1e1": 10, "100": None, '"1"': None},
        ),
        (
            "timestamp_ntz",
            {'"2023-03-12T02:30:00"': datetime(2023, 3, 12, 2, 30), "5": None},
        ),
        ("boolean", {"true": True, '"true"': None, "1": None}),
        ("array<int>", {"[1, 2]": [1, 2], "3": None}),
    ],
)
def test_json_cast_requires_matching_type_and_uses_last_duplicate_key(
    frame, type_name, expected
):
    rows = [
        (value, f'{{"a.b": {{"K": 0, "k": 0, "k": {value}}}}}') for value in expected
    ]
    parsed_df = with_json_object(
        frame(rows, "value string, line string"), "doc", col("line")
    )
    cast_col = cast_json_value(
        get_json_member(col("doc"), ["a.b", "k"]), DataType.fromDDL(type_name)
    )
    assert dict(parsed_df.select("value", cast_col).collect()) == expected


def test_wall_clock_arithmetic_ignores_daylight_saving(frame):
    start = datetime(2022, 3, 13, 1, 59, 0, 500_000)
    end = datetime(2022, 3, 13, 2, 30)
    df = frame([(start, end)], "start timestamp_ntz, end timestamp_ntz")
    result_df = df.select(
        hour_start(col("end")), whole_seconds_between(df.start, df.end)
    )
    assert tuple(result_df.first()) == (datetime(2022, 3, 13, 2), 1859)
