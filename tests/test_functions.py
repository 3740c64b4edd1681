import unicodedata
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from docketry.functions import case_numbers, dates, numbers, rows, text
from docketry.runtime import create_small_df
from tests.support import apply_column_function, collect_rows


def assert_maps(spark, function, cases: dict, data_type: str = "string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases), data_type)))
        == cases
    )


def test_trim_removes_unicode_spaces_but_not_tabs_or_line_breaks(spark):
    cases = {
        " a ": "a",
        "\xa0 é　": "é",
        "\ta\n": "\ta\n",
        "a \n": "a \n",
        " \xa0": "",
        None: None,
    }
    assert_maps(spark, text.trim_spaces, cases)


def test_normalise_trims_before_collapsing_whitespace(spark):
    cases = {
        "  apelação   cível ": "APELACAO CIVEL",
        "\tAPELAÇÃO": " APELACAO",
        "a \r\n\fb": "A B",
        "a\xa0b\vc": "A\xa0B\vC",
        "Acórdão": "ACORDAO",
        "1ª 2º 3°": "1ª 2º 3°",
        "tidy\n": "TIDY ",
        "": "",
        None: None,
    }
    assert_maps(spark, text.normalise, cases)


def test_fold_preserves_inner_whitespace(spark):
    assert_maps(spark, text.fold, {" decisão  monocrática ": "DECISAO  MONOCRATICA"})


@pytest.mark.parametrize("padding", ["", " "], ids=["tidy", "untidy"])
def test_fold_matches_unicode_decomposition_for_latin_letters(spark, padding):
    letters = [
        c
        for c in map(chr, range(0x2200))
        if unicodedata.name(c, "").startswith("LATIN")
    ]
    base_letters = [
        unicodedata.normalize("NFD", letter)[0].upper() for letter in letters
    ]
    # Skip letters that stay lowercase: Python and the JVM differ on recently added Unicode capitals.
    cases = {
        c + padding: base
        for c, base in zip(letters, base_letters)
        if not base.islower()
    }
    assert_maps(spark, text.fold, cases)


def test_parse_integer_accepts_only_optional_sign_and_digits(spark):
    valid_cases = {"12": 12, " +007\t": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid_cases = dict.fromkeys(
        ["2147483648", "1.0", "1e3", "1 2", "\xa01", "\x011", "١", "-", "", None]
    )
    assert_maps(spark, numbers.parse_integer, valid_cases | invalid_cases)


def test_first_integer_does_not_require_date_wrapper(spark):
    cases = {
        "/Date(5-0300)/": 5,
        "a--3": -3,
        "- 3": 3,
        "2025-01-21": 2025,
        "9" * 19: None,
        "x": None,
    }
    assert_maps(spark, numbers.first_integer, cases)
    assert_maps(spark, dates.millis_or_zero, {"9" * 19: 0, None: 0, "(-4)": -4})


def test_percent_rounds_half_up_exactly_for_small_denominators(spark):
    pairs = [
        (part, whole) for whole in [*range(1, 201), 2000] for part in range(whole + 1)
    ]
    df = create_small_df(spark, [*pairs, (0, 0)], "part bigint, whole bigint")
    actual = collect_rows(df.select(numbers.percent(F.col("part"), F.col("whole"))))
    expected_tenths = [
        int(Fraction(1000 * part, whole) + Fraction(1, 2)) for part, whole in pairs
    ]
    assert actual == [(value / 10,) for value in expected_tenths] + [(None,)]


def test_ratio_sort_key_is_exact_beyond_double_precision(spark):
    n = 10**12
    pairs = [(n - 1, n), (n - 2, n - 1), (1, 3), (n, 3 * n), (5, 5)]
    sort_key = numbers.exact_ratio_sort_key(F.col("part"), F.col("whole"))
    keys = [
        tuple(row[0])
        for row in create_small_df(spark, pairs, "part long, whole long")
        .select(sort_key)
        .collect()
    ]
    assert keys[2] == keys[3] < keys[1] < keys[0] < keys[4]


def test_epoch_millis_to_date_uses_fixed_utc_offset(spark):
    cases = {
        1737428400000: date(2025, 1, 21),
        1737428399999: date(2025, 1, 20),
        1514772000000: date(2017, 12, 31),
        2025: date(1969, 12, 31),
        253402300799999: date(9999, 12, 31),
        **dict.fromkeys(
            [0, -62135589600000, 253402300800000, 2**63 - 1, -(2**63), None]
        ),
    }
    assert_maps(
        spark, lambda millis: dates.epoch_millis_to_date(millis, -3), cases, "bigint"
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (dates.month_text, "2024-10"),
        (dates.day_first_date, "06/10/2024"),
        (dates.day_first_time, "06/10/2024 02:30:05"),
        (dates.iso_utc_time, "2024-10-06T02:30:05+00:00"),
        (dates.seconds_of_time, Decimal("1728181805.999999")),
    ],
)
def test_timestamp_functions_ignore_session_time_zone_dst(spark, function, expected):
    dst_gap_time = datetime(2024, 10, 6, 2, 30, 5, 999999)
    assert_maps(spark, function, {dst_gap_time: expected, None: None}, "timestamp_ntz")


def test_case_number_validation_and_parsing(spark):
    check_digits = 98 - int("0000123" + "2020" + "8" + "99" + "0042" + "00") % 97
    valid_number = f"0000123-{check_digits:02}.2020.8.99.0042"
    invalid_number = valid_number.replace("0042", "0043")
    cases = {
        valid_number: True,
        invalid_number: False,
        valid_number + "\n": None,
        "SIGILO": None,
    }
    assert_maps(spark, case_numbers.has_valid_check_digits, cases)
    assert_maps(
        spark, case_numbers.filing_year, {valid_number: 2020, valid_number[1:]: None}
    )
    assert_maps(spark, case_numbers.origin_code, {valid_number: "0042", "": None})


def test_row_hash_differs_when_values_shift_between_columns(spark):
    records = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    df = create_small_df(spark, records, "x string, y string")
    assert df.select(rows.row_hash(["x", "y"])).distinct().count() == len(records)
