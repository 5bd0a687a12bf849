"""Test cleansing rules on edge cases and against Python references on fuzzed input."""

import json
import math
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from funnelworks.functions.lists import (
    parse_canonical_list,
    canonical_list,
    register_list_cleaner,
)
from funnelworks.functions.sqltext import literal
from funnelworks.operators import cleansing
from tests.builders import make_df

EDGE_CASES = {
    cleansing.repair_century: {
        "0024-03-05": date(2024, 3, 5),
        "2024-03-05": date(2024, 3, 5),
        "24-03-05": date(2024, 3, 5),
        "été 24-02-29": date(2024, 2, 29),
        "1999-12-31": date(2099, 12, 31),
        **dict.fromkeys(
            [None, "", "0023-02-29", "24-3-5", "24-03-05 ", "2024-03-05 10:00:00"]
        ),
    },
    cleansing.clean_month_labels: {
        "Jan-24": date(2024, 1, 1),
        "sEP-24": date(2024, 9, 1),
        "Dec-99": date(2099, 12, 1),
        **dict.fromkeys(
            [None, "", "January-24", "Jan-2024", " Jan-24", "Jan-24\n", "Q3-23"]
        ),
    },
    cleansing.coerce_timestamps: {
        " 2024-01-01 ": datetime(2024, 1, 1),
        "2024-01-01 23:30:00-08:00": datetime(2024, 1, 1, 23, 30),
        "2024-03-10T02:30:00.123456Z": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "0024-03-05 10:00:00": datetime(24, 3, 5, 10),
        **dict.fromkeys(
            [None, "x", "2024", "2024-01-01Z", "2024-01-01 10:00", "2024-01-01\n"]
        ),
        **dict.fromkeys(["2024-01-01 24:00:00", "2024-01-01 23:59:60", "0000-01-01"]),
    },
    cleansing.clean_currency: {
        "US$\xa012\xa0345,67": Decimal("12345.67"),
        "US$1,234": Decimal("1.23"),
        " -0,005 ": Decimal("-0.01"),
        "1e3": Decimal("1000.00"),
        "9999999999,99": Decimal("9999999999.99"),
        **dict.fromkeys(
            [None, "US$1,234.56", "n/a", "us$5", "9999999999,995", "1 200,00"]
        ),
    },
    cleansing.clean_decimal_commas: {
        "1000,5": 1000.5,
        " -1,5E+04 ": -15000.0,
        ",5": 0.5,
        **dict.fromkeys(
            [None, "", "1.234,5", "nan", "inf", "1d", "1e999", "0x10", "٣", "1\t"]
        ),
    },
    cleansing.clean_whole_numbers: {
        "3.0": 3,
        "2.5": 3,
        "-2.5": -3,
        "2.4999999999999999999999999999999999999999": 2,
        "1e2": 100,
        "1e-999999999": 0,
        "0e99": 0,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            [None, "2,5", "3+", "two", "9223372036854775808", "1e999999999"]
        ),
    },
    cleansing.clean_list_columns: {
        "['a', 'b']": ["a", "b"],
        '["a","b"]': ["a", "b"],
        " [ 'A ' , '', 'a, b' ] ": ["A ", "", "a, b"],
        "['a', ', ', 'b']": ["a", ", ", "b"],
        "[', ', ', ']": [", ", ", "],
        "['点心', '🙂', 'caf\\u00e9']": ["点心", "🙂", "café"],
        '[""]': [""],
        "'a'": ["a"],
        "7": ["7"],
        "{'b': 1, 'a': [true]}": ['{"b":1,"a":[true]}'],
        "[1, null, ['x', 2]]": ["1", None, '["x",2]'],
        **{
            text: []
            for text in [
                None,
                "",
                " NaN ",
                "NULL",
                "[ ]",
                "['']",
                "[' ']",
                "a",
                "[NaN]",
            ]
        },
        **{
            text: []
            for text in [
                "['joe's']",
                "[None]",
                "['a',]",
                "['a'] x",
                "['a']]",
                "'a', 'b'",
            ]
        },
    },
}


def run_cleansing_step(spark, step, texts):
    df = make_df(
        spark, [(text, text) for text in texts], "text STRING, `the value` STRING"
    )
    return dict(step(df, ["the value"]).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("step", EDGE_CASES, ids=lambda step: step.__name__)
def test_edge_cases(new_session, step, ansi):
    settings = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.session.timeZone": "America/New_York",
    }
    assert (
        run_cleansing_step(new_session(settings), step, EDGE_CASES[step])
        == EDGE_CASES[step]
    )


def python_list(text):
    def reject_constant(constant):
        raise ValueError(constant)

    compact_text = re.sub(r"\s", "", text, flags=re.ASCII)
    if text.strip(" ").lower() in ("nan", "null") or compact_text in ("[]", "['']"):
        return []
    try:
        value = json.loads(text.replace("'", '"'), parse_constant=reject_constant)
    except ValueError:
        return []
    return [
        (
            item
            if item is None or isinstance(item, str)
            else json.dumps(item, separators=(",", ":"), ensure_ascii=False)
        )
        for item in (value if isinstance(value, list) else [value])
    ]


def parse_reference_number(text):
    match = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII)
    return Decimal(text) if match else None


def python_double(text):
    number = parse_reference_number(text.replace(",", "."))
    return (
        float(number) if number is not None and math.isfinite(float(number)) else None
    )


def python_money(text):
    number = parse_reference_number(
        text.replace("US$", "").replace("\xa0", "").replace(",", ".")
    )
    if number is None or number.copy_abs() >= Decimal("9999999999.995"):
        return None
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=50))


def python_time(text):
    time_pattern = r"([ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?"
    match = re.fullmatch(
        rf"(\d{{4}}-\d\d-\d\d)(?:{time_pattern})?", text.strip(" "), re.ASCII
    )
    try:
        return match and datetime.fromisoformat(match[1] + (match[2] or ""))
    except ValueError:
        return None


def mutate_texts(texts, count=4000):
    """Generate fuzzed variants by randomly deleting, inserting or replacing a few characters."""
    rng = Random(0)
    alphabet = [*sorted(set("".join(texts))), "", "", "", " ", "\t", "\n"]
    variants = set()
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(alphabet) + text[pos + rng.randint(0, 1) :]
        variants.add(text)
    return sorted(variants)


@pytest.mark.parametrize(
    ("step", "in_python", "texts"),
    [
        (
            cleansing.clean_list_columns,
            python_list,
            ["['a', 'é b', 'c']", '["a",null]', "['']", "nan", "'a\\n'", "[['a'], 1]"],
        ),
        (
            cleansing.clean_decimal_commas,
            python_double,
            ["1234,56", "-1.5E+04", "1e308", "2d"],
        ),
        (
            cleansing.clean_currency,
            python_money,
            ["US$\xa01\xa0234,565", "-9999999999.99", "1e2"],
        ),
        (
            cleansing.coerce_timestamps,
            python_time,
            [
                "2024-02-29",
                "2023-12-31 23:59:59",
                "2024-06-30T00:10:00.123Z",
                "2024-01-01+01:00",
            ],
        ),
    ],
    ids=["lists", "doubles", "money", "times"],
)
def test_parsing_matches_python_reference_on_fuzzed_input(
    spark, step, in_python, texts
):
    variants = mutate_texts(texts)
    assert run_cleansing_step(spark, step, variants) == {
        text: in_python(text) for text in variants
    }


def test_canonical_json_maps_one_to_one_to_lists(spark):
    texts = mutate_texts(
        ["['a', 'é b', ',']", '["a",null,"null"]', "['', '\\\\']", "['🙂/\x7f']", "nan"]
    )
    texts += filter(None, EDGE_CASES[cleansing.clean_list_columns])
    lists_df = make_df(spark, [(text,) for text in texts], "text STRING")
    canonical_df = lists_df.selectExpr("text", f"{canonical_list('text')} AS json")
    rows = canonical_df.selectExpr(
        "*", f"{parse_canonical_list('json')} AS items"
    ).collect()
    assert {row.text: row.items for row in rows} == {
        text: python_list(text) for text in texts
    }
    assert len({row.json for row in rows}) == len({tuple(row.items) for row in rows})


def test_parses_large_list_without_truncation(spark):
    items = [f"item {n}" for n in range(50_000)]
    texts = [str(items), json.dumps(items)]
    assert run_cleansing_step(
        spark, cleansing.clean_list_columns, texts
    ) == dict.fromkeys(texts, items)


def test_list_cleaner_is_callable_from_sql(spark):
    register_list_cleaner(spark)
    cases = EDGE_CASES[cleansing.clean_list_columns]
    texts_df = make_df(spark, [(text,) for text in cases], "text STRING")
    assert dict(texts_df.selectExpr("text", "clean_str_array(text)").collect()) == cases


@pytest.mark.parametrize(
    ("step", "readable"),
    [
        (cleansing.repair_century, "0024-03-05"),
        (cleansing.clean_month_labels, "Jan-24"),
        (cleansing.coerce_timestamps, "2024-03-05"),
    ],
)
def test_strict_mode_rejects_unparseable_text_but_allows_null(spark, step, readable):
    def run_strict(*texts):
        df = make_df(spark, [(text,) for text in texts], "due STRING")
        return step(df, ["due"], strict=True).collect()

    assert [row.due is None for row in run_strict(readable, None)] == [False, True]
    with pytest.raises(
        SparkRuntimeException, match=r"Unreadable date in `due`: \[soon\]"
    ):
        run_strict(readable, "soon")


def test_normalize_labels_trims_only_spaces_and_uppercases_unicode(spark):
    expected = {
        " a  b ": "A  B",
        "straße": "STRASSE",
        "\ta\xa0": "\tA\xa0",
        "": "",
        None: None,
    }
    assert run_cleansing_step(spark, cleansing.normalize_labels, expected) == expected


def test_serializes_lists_as_compact_uppercase_json(spark):
    lists_df = make_df(spark, [(["a", "b c", "é"],), ([],)], "items ARRAY<STRING>")
    serialized_df = cleansing.lists_to_text(lists_df, ["items"])
    assert [text for (text,) in serialized_df.collect()] == ['["A","B C","É"]', "[]"]


def test_defaults_replace_null_but_not_zero(spark):
    counts_df = make_df(spark, [(None,), (0,)], "n BIGINT")
    assert [n for (n,) in cleansing.fill_defaults(counts_df, {"n": 1}).collect()] == [
        1,
        0,
    ]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\",
        "${env:HOME}",
        "50\\%_",
        "\n\0",
        -1.5e-7,
        2**40,
        True,
        date(24, 1, 1),
        None,
    ],
)
def test_sql_literal_round_trips(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_marking_columns_unused_does_not_affect_deduplication(spark):
    # Synthetic strings that collide when concatenated, plus two that are not valid UTF-8.
    texts = [
        None,
        b"",
        b":",
        b"-1",
        b"0:",
        b"a",
        b"a:",
        b":a",
        b"1:a",
        b"a:-1",
        b"\xfe",
        b"\xff",
    ]
    numbers = [(None, 0.0), (None, -0.0), (-1, 0.0), (0, None)]
    rows = [
        (left, right, *pair) for left in texts for right in texts for pair in numbers
    ]
    binary_df = make_df(spark, rows * 2, "a BINARY, b BINARY, n BIGINT, x DOUBLE")
    input_df = binary_df.selectExpr("string(a) AS a", "string(b) AS b", "n", "x")

    def collect_deduplicated(*unused_columns):
        deduplicated_df = cleansing.drop_duplicate_rows(input_df, unused_columns)
        return deduplicated_df.selectExpr("hex(a)", "hex(b)", "n", "x").collect()

    expected = set(collect_deduplicated())
    assert len(expected) == 3 * len(texts) ** 2
    for actual in (
        collect_deduplicated("a", "b"),
        collect_deduplicated(*input_df.columns),
    ):
        assert len(actual) == len(expected) and set(actual) == expected
