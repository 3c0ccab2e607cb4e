import hashlib
import random
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.functions import conversion, identifiers, ids, keys, text, times
from keyloom.sources.scratch import create_literal_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column expression maps each input to its expected value."""

    def check_cases(expression, cases: dict, type_name: str = "string"):
        df = create_literal_df(
            spark, [(value,) for value in cases], f"value {type_name}"
        )
        assert (
            dict(
                zip(
                    cases,
                    (row[0] for row in df.select(expression(F.col("value"))).collect()),
                )
            )
            == cases
        )

    return check_cases


def test_trim_strips_control_characters_but_not_unicode_spaces(check):
    unicode_padded = "\u00a0a\u3000"
    check(
        text.trim,
        {
            "\t a b\r\n": "a b",
            "\x00\x1fa\x01": "a",
            unicode_padded: unicode_padded,
            " \n": "",
            None: None,
        },
    )


def test_masks_count_code_points(check):
    check(text.keep_initial, {"😀bc": "😀*", "a": "a*", None: None})
    check(
        text.keep_last_four,
        {"123456": "**3456", "1234": "****", "😀": "*", "😀1234": "*1234", None: None},
    )


def test_feed_keys_allow_only_unicode_bmp_digits_and_underscores(check):
    check(
        keys.feed_key_fault,
        {
            "0042_8612000000042": None,
            " 7\n": None,
            "_1_": None,
            "١٢٣": None,
            "１２": None,
            None: "null_key",
            "": "empty_key",
            " ___ ": "empty_key",
            "0042-8612000000042": "not_numeric",
            "𝟏𝟐": "not_numeric",
            "1 2": "not_numeric",
            "1\n2": "not_numeric",
            "_ _": "not_numeric",
            "²": "not_numeric",
        },
    )


def test_history_keys_are_normalized_or_dropped(check):
    check(
        lambda value: F.when(keys.is_history_key(value), keys.history_key(value)),
        {
            "8612000000042": "0042_8612000000042",
            "\t8612000000042 ": "0042_8612000000042",
            "0042-8612000000042": "0042_8612000000042",
            "123456789012345678": "123456789012345678",
            "861-123-45678": "5678_861-123-45678",
            "0042_8612000000042": None,
            "8622000000042": None,
            "+8612000000042": None,
            "-" * 18: None,
            None: None,
        },
    )


def test_key_variants_normalize_to_same_subscriber_number(check):
    variants = ["8612000000042", "0042_8612000000042", "9_9_8612000000042"]
    check(
        keys.subscriber_number,
        dict.fromkeys(variants, "8612000000042") | {" 7 ": "7", "7_": ""},
    )
    check(
        keys.canonical_key,
        dict.fromkeys(variants, "0042_8612000000042")
        | {" 8612000000042": None, "7": None},
    )


def test_epoch_seconds_floors_to_milliseconds_then_truncates_toward_zero(check):
    cases = {-0.5: 0, -0.9991: -1, -1.5: -1, 1.999999: 1}
    check(
        times.epoch_seconds,
        {datetime.fromtimestamp(ts, UTC): expected for ts, expected in cases.items()},
        "timestamp",
    )


def test_day_start_rejects_invalid_dates(check):
    check(
        times.day_start,
        {
            "19700102": 86_400,
            "20180230": None,
            "2018528": None,
            "20180528 ": None,
            "": None,
        },
    )
    assert times.parse_day_start("19700102") == 86_400
    for day in ("20180230", "2018-05-28", "20180528' OR '1'='1"):
        with pytest.raises(ValueError):
            times.parse_day_start(day)


def test_document_id_strips_leading_zeros_and_does_not_escape_values(check):
    def compute_digest(value: str) -> str:
        return hashlib.md5(
            f'{{"phonenum":"1","attriname":"qq","attrivalue":"{value}"}}'.encode()
        ).hexdigest()

    values = ['a"b\\', "张", *map(str, range(600))]
    assert any(compute_digest(value).startswith("00") for value in values)
    check(
        lambda value: ids.document_id(F.lit("1"), F.lit("qq"), value),
        {v: compute_digest(v).lstrip("0") for v in values},
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", ""),
        ("a", "b"),
        (None, None),
        ("", ""),
    ]
    df = create_literal_df(spark, rows + rows, "x string, y string")
    assert df.select(*ids.fingerprint(df.columns)).distinct().count() == len(rows)


@pytest.mark.parametrize(
    "type_name, cases",
    {
        "boolean": {
            "true": True,
            "TRUE": True,
            "yes": False,
            "1": False,
            "": None,
            "null": None,
        },
        "int": {
            "+12": 12,
            "0012": 12,
            "-2147483648": -(2**31),
            "2147483648": None,
            "1.5": None,
            "1e2": None,
            "١": None,
        },
        "long": {"2147483648": 2**31, "9223372036854775808": None, "12,000": None},
        "float": {"5.5": 5.5, "1e39": None, "5f": None},
        "double": {
            "9550e0": 9550.0,
            ".5": 0.5,
            "5.": 5.0,
            ".": None,
            "1e999": None,
            "inf": None,
            "NaN": None,
        },
        "string": {"": "", "null": "null"},
    }.items(),
)
def test_parsing_is_stricter_than_a_cast(check, type_name, cases):
    check(lambda value: conversion.parse(value, type_name), cases)


@pytest.mark.parametrize(
    "type_name, numpy_type, exponents",
    [("float", np.float32, 36), ("double", np.float64, 300)],
)
def test_floats_are_formatted_with_shortest_representation(
    check, type_name, numpy_type, exponents
):
    def format_shortest(value: str) -> str:
        number = numpy_type(value)
        if number == 0 or 0.001 <= abs(number) < 1e7:
            return np.format_float_positional(number, trim="0")
        mantissa, exponent = np.format_float_scientific(number, trim="0").split("e")
        return f"{mantissa}E{int(exponent)}"

    rng = random.Random(1)
    values = [
        "5",
        "-0",
        "0.001",
        "0.00099",
        "9999999",
        "1e7",
        "12500000",
        "123456789",
        "2e23",
    ]
    values += [
        f"{rng.randrange(10 ** rng.randint(1, 12))}e{rng.randint(-12, 12)}"
        for _ in range(3000)
    ]
    values += [
        f"{rng.randrange(1000)}e{rng.randint(-exponents, exponents - 3)}"
        for _ in range(1000)
    ]
    check(
        lambda value: conversion.format_value(
            conversion.parse(value, type_name), type_name
        ),
        {value: format_shortest(value) for value in values},
    )


@pytest.mark.parametrize(
    "label, cases",
    {
        "imei": {
            "490154203237518": "ok",
            "490154203237519": "bad_check",
            "49015420323751": "bad_form",
        },
        "imsi": {"001010000000001": "ok", "001010000000001\n": "bad_form"},
        "bankCard": {
            "4111111111111111": "ok",
            "4111111111111112": "bad_check",
            "": "bad_form",
        },
        "idNum": {
            "11010519491231002X": "ok",
            "110105194912310021": "bad_check",
            "11010519491231002x": "bad_form",
        },
    }.items(),
)
def test_check_digits(check, label, cases):
    # The valid numbers are published examples from each standard, not real personal data.
    check(lambda value: identifiers.verdict(F.lit(label), value), cases)
