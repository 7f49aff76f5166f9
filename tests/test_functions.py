"""Test column functions against known examples, and against reference implementations on random input.

All corrupted and mis-encoded text in this module is synthetic.
"""

import random
from datetime import datetime
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from deedbook.functions import dates, encoding, flags, numbers, text
from tests.by_hand import values as by_hand
from tests.support import apply_column_function, create_df, collect_sorted_tuples

NAN = float("nan")


def to_mojibake(value):
    return "".join(
        bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in value.encode()
    )


def generate_random_strings(fragments, count=6000, max_fragments=7):
    rng = random.Random(7)
    return [
        None,
        *(
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(count)
        ),
    ]


def assert_cases(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def assert_matches_reference(spark, function, reference_fn, inputs):
    assert_cases(spark, function, {value: reference_fn(value) for value in inputs})


WORDS = "the |The |res|Res|apt|APTS|twr|intl|Park|5|pm|o'neil|ß|ǆ|İ|Σ|é|ª|µ|ﬁ|𐐨|²|مصر|😀".split(
    "|"
)
SEPARATORS = list(".-_/& '\t\n\xa0\x1f\x85\u2003\u0301") + [" ", " "]
CORRUPTED_FRAGMENTS = [
    *(to_mojibake(word) for word in ("مصر", "في", "ي", "é")),
    *(to_mojibake(word).lower() for word in ("ج", "ي")),
    *(quote(word) for word in ("مصر", quote("م"), to_mojibake("م"), "\ufffd")),
    to_mojibake(to_mojibake("ف")),
    *"% %2 %20 %25 %d8 %A7 %ED%A0%80 %F0%9F %E2%82 %C0%80 %F4%90 +".split(),
    *"X0081 X0041 x0081 U+001f \\u009F \\x7F \\x7E".split(),
    *"&#x81; &#x081; &#x0081; &#x00081; Ø Ù Ã Â ø ù š ¬ í ð à ô € الت a \ufffd \x81 \x00 😀".split(),
    *" \t\xa0\u2003",
]


def test_normalize_text_examples(spark):
    cases = {
        "the  palm-hills_twr": "Palm Hills Tower",
        "Lake Res.": "Lake Residences.",
        "apt.5": "Apartments5",
        "res.apt": "Residencesapt",
        "R&D intl": "R And D International",
        "o'neil 5-7pm": "O'Neil 5 7Pm",
        "-the park": "The Park",
        "N/A": "N A",
        "--": None,
        None: None,
    }
    assert_cases(spark, text.normalize_text, cases)


def test_normalize_text_on_random_input(spark):
    assert_matches_reference(
        spark,
        text.normalize_text,
        by_hand.normalize,
        generate_random_strings(WORDS + SEPARATORS, 20_000),
    )


def test_normalize_text_accepts_custom_abbreviations(spark):
    assert_cases(
        spark,
        lambda value: text.normalize_text(value, {"bldg": "$ building"}),
        {"Bldg Res": "$ Building Res"},
    )
    assert_cases(
        spark,
        lambda value: text.normalize_text(value, {}),
        {"Lake Res": "Lake Res", "the apt": "Apt"},
    )


def test_trim_lower(spark):
    assert_matches_reference(
        spark,
        text.trim_lower,
        lambda value: value and value.strip().lower(),
        generate_random_strings(WORDS + SEPARATORS),
    )


def test_decode_text_examples(spark):
    cases = {
        quote("برج النيل"): "برج النيل",
        to_mojibake("برج النيل"): "برج النيل",
        to_mojibake("برج النيل").title(): "برج النيل",
        "50% a+b %D9%85": "50% a+b م",
        "a%20b": "a%20b",
        "cafÃ©": "cafÃ©",
        "مصر " + to_mojibake("من"): "من",
        "a X0081 b X0041": "a b X0041",
        "a\tb\n": "ab",
        "\x81": "",
    }
    assert_cases(spark, encoding.decode_text, cases)


@pytest.mark.parametrize(
    ("function", "rule"),
    [
        (encoding.decode_percent, by_hand.decode_percent),
        (encoding.decode_text, by_hand.decode),
        (
            encoding.strip_control_escapes,
            lambda value: value and by_hand.remove_escaped_control_chars(value),
        ),
        (
            encoding.strip_control_chars,
            lambda value: value and by_hand.remove_control_chars(value),
        ),
        (
            encoding.mojibake_repair,
            lambda value: dict(zip(("repaired", "method"), by_hand.repair(value))),
        ),
        (encoding.decode_ungated, lambda value: by_hand.ungated(value)[0]),
        (
            lambda value: encoding.decode_ungated(value, patch=True),
            lambda value: by_hand.ungated(value)[1],
        ),
        (
            encoding.unwrap_encodings,
            lambda value: dict(zip(("unwrapped", "layers"), by_hand.unwrap(value))),
        ),
    ],
)
def test_decoders_on_random_input(spark, function, rule):
    assert_matches_reference(
        spark, function, rule, generate_random_strings(CORRUPTED_FRAGMENTS, 20_000, 5)
    )


def test_unwrap_encodings_has_no_depth_limit(spark):
    encoded = to_mojibake(to_mojibake("فيلا"))
    for _ in range(60):
        encoded = quote(encoded)
    assert_cases(
        spark, encoding.unwrap_encodings, {encoded: {"unwrapped": "فيلا", "layers": 62}}
    )


def test_long_strings_are_not_truncated(spark):
    long_texts = [
        "Park " * 100_000 + "Res",
        "a" + " " * 300_000 + "b ",
        quote("م") * 100_000,
    ]
    assert_matches_reference(
        spark,
        lambda value: encoding.decode_text(text.normalize_text(value)),
        by_hand.tidy,
        long_texts,
    )
    assert [
        result["layers"]
        for result in apply_column_function(
            spark, encoding.unwrap_encodings, long_texts
        )
    ] == [0, 0, 1]


def test_parse_timestamp_examples(spark):
    fourth_of_march = "2024 3 4|4 3 2024|2024-3-4|04/03/2024|4 March 2024|mar 4, 2024|20240304|\t2024_03_04 "
    unparseable = "2024 2 30|soon|None||0000-01-01 00:00:00|2024-03-04 24:00:00|2024-03-04 0:30 AM|2024-03-04T10:30Z"
    cases = {
        **dict.fromkeys(fourth_of_march.split("|"), datetime(2024, 3, 4)),
        **dict.fromkeys(unparseable.split("|")),
        "03/25/2024": datetime(2024, 3, 25),
        "2024-03-04T10:30:15.999": datetime(2024, 3, 4, 10, 30, 15),
        "4.3.2024 12:05am": datetime(2024, 3, 4, 0, 5),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert_cases(spark, dates.parse_timestamp, cases)


def generate_random_dates():
    rng = random.Random(3)
    fields = "2024 2024 2024 1582 0000 24 1 02 2 10 12 13 29 31 0 003 Feb SEPT march 20240229 ٤".split()
    separators = ["-", "-", "/", "/", "/", " ", ", ", ".", "_", "\xa0", ""]
    times = "||| 9:05|T23:59:59| 12:00 AM| 13:00pm| 7:5| 1:2:3|_1:02:03.5 pM| 1:02:60|.".split(
        "|"
    )
    for _ in range(40_000):
        separator = rng.choice(separators)
        yield separator.join(
            rng.choices(fields, k=rng.choice([3, 3, 3, 3, 1, 2]))
        ) + rng.choice(times)


def test_parse_timestamp_on_random_input(spark):
    assert_matches_reference(
        spark, dates.parse_timestamp, by_hand.timestamp, generate_random_dates()
    )


def test_known_formats_on_random_input(spark):
    def get_matching_formats(value):
        matches = [
            F.when(dates.matches_format(value, date_format), n)
            for n, date_format in enumerate(dates.KNOWN_FORMATS, 1)
        ]
        return F.array_compact(F.array(*matches))

    assert_matches_reference(
        spark, get_matching_formats, by_hand.fitting_formats, generate_random_dates()
    )


def test_timestamp_formatting_ignores_daylight_saving(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 999_000)
    assert_cases(
        spark,
        dates.iso_text,
        {dst_gap_timestamp: "2024-03-10 02:30:00", None: None},
        "timestamp_ntz",
    )
    assert_cases(
        spark,
        dates.report_text,
        {dst_gap_timestamp: "03/10/2024 02:30:00", None: ""},
        "timestamp_ntz",
    )
    assert_cases(
        spark,
        lambda timestamp: dates.report_text(timestamp, "MMM d, H:mm"),
        {dst_gap_timestamp: "Mar 10, 2:30"},
        "timestamp_ntz",
    )


def test_elapsed_days(spark):
    created = datetime(2024, 3, 9, 12)
    rows = [
        (1, created, datetime(2024, 3, 11, 11)),
        (2, created, datetime(2024, 3, 10, 12)),
        (3, created, datetime(2024, 1, 1)),
        (4, created, None),
        (5, None, created),
    ]
    df = create_df(spark, rows, "n int, created timestamp_ntz, updated timestamp_ntz")
    elapsed_df = df.select(
        "n", dates.elapsed_days(df.created, df.updated).alias("days")
    )
    assert collect_sorted_tuples(elapsed_df) == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, None),
    ]


def test_parse_boolean(spark):
    cases = {
        **dict.fromkeys(["1", "1.0", "01", "10e-1", " YES\t", "t", "On"], True),
        **dict.fromkeys(["0", "-0.0", "n", "False", "off"], False),
        **dict.fromkeys(
            [
                "2",
                "-1",
                "1f",
                "1d",
                "NaN",
                "maybe",
                "null",
                "",
                None,
                "1e-400",
                "1." + "0" * 19 + "1",
            ]
        ),
    }
    assert_cases(spark, flags.parse_boolean, cases)
    assert_cases(
        spark,
        flags.number_as_boolean,
        {1.0: True, 0.0: False, 0.5: None, NAN: None},
        "double",
    )
    assert_cases(spark, flags.number_as_boolean, {1: True, 0: False, 2: None}, "bigint")


def test_number_parsing_on_random_input(spark):
    edge_cases = [
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.0",
        "1e-400",
        "1." + "0" * 50 + "1",
    ]
    inputs = [
        *generate_random_strings([*"0011259..e-+ d", "E", "00", "\xa0"], 20_000, 6),
        *edge_cases,
        "0e99",
        "9007199254740993.0",
    ]
    assert_matches_reference(
        spark,
        numbers.parse_number,
        lambda value: by_hand.typed(value, "double"),
        inputs,
    )
    assert_matches_reference(
        spark,
        numbers.parse_whole_number,
        lambda value: by_hand.typed(value, "bigint"),
        inputs,
    )


def test_number_formatting(spark):
    assert_cases(
        spark,
        numbers.shortest_decimal,
        {2.0: "2", 0.5: "0.5", -1e10: "-10000000000", 1e-5: "0.00001"},
        "double",
    )
    assert_cases(
        spark, numbers.shortest_decimal, {-(2**63): str(-(2**63)), None: None}, "bigint"
    )
    cases = {0.125: "0.13", -2.5: "-2.50", 1e40: f"1{'0' * 40}.00", None: None}
    assert_cases(spark, numbers.two_decimals, cases, "double")


def test_nan_to_null(spark):
    assert_cases(
        spark, numbers.nan_to_null, {NAN: None, 0.0: 0.0, None: None}, "double"
    )
