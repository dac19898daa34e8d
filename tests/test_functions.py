import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import settings
from tillroll.functions import csv_fields, dates, numbers, text
from tillroll.functions.draws import UniformSampler


def evaluate(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results keyed by input value."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def assert_evaluates_to(spark, function, expected, data_type="string"):
    assert evaluate(spark, function, expected, data_type) == expected


def test_title_case_starts_a_word_after_any_uncased_character(spark):
    expected = {
        "mary o'neil": "Mary O'Neil",
        "ANNE-MARIE smith": "Anne-Marie Smith",
        "dr. j.r. mcdonald III": "Dr. J.R. Mcdonald Iii",
        "3rd street": "3Rd Street",
        "élodie d'été": "Élodie D'Été",
        "  two\nlines\t ": "  Two\nLines\t ",
        "e\u0301a": "E\u0301A",
        "名前abc": "名前Abc",
        "ǆa ßa ΟΔΟΣ": "ǅa Ssa Οδος",
        "ⓐⒷ": "ⓐⒷ",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, text.title_case, expected)


def test_title_case_matches_python_str_title(spark):
    rng = random.Random(0)
    alphabet = "abcXYZ éÉñßøиЖλ'-.3\n\xa0ア\u0301\U0001f600"
    names = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(3000)
    } | {"o'ab-" * 20_000}
    assert_evaluates_to(spark, text.title_case, {name: name.title() for name in names})


def test_missing_markers_match_exactly(spark):
    expected = {marker: None for marker in text.MISSING_MARKERS} | {
        value: value for value in (" NA", "Na", "NAN", " ")
    }
    assert_evaluates_to(spark, text.null_if_missing, expected)


def test_email_normalisation_affects_only_ascii(spark):
    assert_evaluates_to(
        spark,
        text.normalised_email,
        {" A@X.test ": "a@x.test", "\tÉ@x": "\tÉ@x", "none": None, None: None},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_ignores_time_zones_and_returns_null_for_invalid_input(spark, ansi):
    valid = [
        "2024-03-04",
        "2024-03-04 23:30:00",
        "2024-03-04T23:30:00-05:00",
        "2024-03-04T00:00:00Z",
    ]
    valid += ["20240304", "3/4/2024", "03/04/2024"]
    invalid = [
        "2024-02-30",
        "2023-02-29",
        "2024-3-4",
        "2024",
        "2024-03-04 junk",
        "2024-03-04\n",
        " 2024-03-04",
    ]
    invalid += [
        "2024-03-04T24:00:00",
        "2024-03-04T10:00",
        "2024-03-04Z",
        "13/4/2024",
        "1677-12-31",
        "2262-01-01",
    ]
    edge_cases = {
        "1678-01-01": date(1678, 1, 1),
        "12/31/2261": date(2261, 12, 31),
        "20000229": date(2000, 2, 29),
    }
    expected = (
        dict.fromkeys(valid, date(2024, 3, 4)) | dict.fromkeys(invalid) | edge_cases
    )
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    ):
        assert_evaluates_to(spark, dates.parse_date, expected)


def test_parse_date_or_default_falls_back_unless_format_is_year_first(spark):
    default = date(2000, 1, 1)
    expected = {
        "20240304": date(2024, 3, 4),
        "3/4/2024": default,
        "junk": default,
        None: default,
    }
    assert_evaluates_to(
        spark, lambda value: dates.parse_date_or_default(value, lit(default)), expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_quantities_must_be_32_bit_integers(spark, ansi):
    expected = {
        "3": 3,
        " +3.0 ": 3,
        "3.": 3,
        "30e-1": 3,
        "1.5e1": 15,
        "-0": 0,
        "0.0e-9": 0,
        "0e99": 0,
    }
    expected |= {"2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    invalid = [
        "2147483648",
        "-2147483649",
        "3.5",
        "3.00000000000000000001",
        "1e-400",
        "1e400",
        "3d",
        "\t3",
        "٣",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_evaluates_to(
            spark,
            lambda v: numbers.to_quantity(v, numbers.parse_number(v)),
            expected | dict.fromkeys(invalid),
        )


def test_prices_round_half_away_from_zero_in_decimal(spark):
    expected = {
        "0.125": "0.13",
        "-0.125": "-0.13",
        "1.005": "1.01",
        "125e-3": "0.13",
        ".5": "0.50",
    }
    expected |= {
        "0.0049999999999999999999": "0.00",
        "1e-999999999": "0.00",
        "0." + "3" * 60: "0.33",
    }
    expected |= {"99999999.994": "99999999.99"}
    prices = {raw: Decimal(price) for raw, price in expected.items()}
    invalid = dict.fromkeys(
        ["99999999.995", "1e999999999", "inf", "NaN", "12.5f", "1,50"]
    )
    assert_evaluates_to(
        spark,
        lambda value: numbers.to_price(value, numbers.parse_number(value)),
        prices | invalid,
    )


def test_parse_integer_accepts_only_64_bit_integers(spark):
    expected = {" +7 ": 7, "-9223372036854775808": -(2**63), "0" * 30 + "7": 7}
    assert_evaluates_to(
        spark,
        numbers.parse_integer,
        expected | dict.fromkeys(["9223372036854775808", "7.0", "7e0"]),
    )


def test_amounts_round_half_to_even_in_double_precision(spark):
    expected = {
        0.125: "0.12",
        1.005: "1.00",
        1.015: "1.01",
        0.545: "0.55",
        -0.125: "-0.12",
    }
    amounts = {price: Decimal(amount) for price, amount in expected.items()} | {
        1e10: None,
        1e300: None,
        None: None,
    }
    assert_evaluates_to(
        spark, lambda price: numbers.line_amount(lit(1), price), amounts, "double"
    )


def test_money_text_has_two_decimals_and_no_thousands_separator(spark):
    expected = {
        Decimal("0"): "0.00",
        Decimal("-0.5"): "-0.50",
        Decimal("1234567.8"): "1234567.80",
    }
    assert_evaluates_to(spark, numbers.money_text, expected, "decimal(12,2)")


def test_split_record_enforces_strict_csv_quoting(spark):
    long_field = 'a""b' * 50_000
    expected = {
        'a,"b ""q"", c",, d\\': ["a", 'b "q", c', "", " d\\"],
        '"x\r\ny",""': ["x\r\ny", ""],
        f'"{long_field}",': [long_field.replace('""', '"'), ""],
    }
    malformed = dict.fromkeys(['a"b', '"a"b', ' "a"', '"open', "a\nb", "a\n", "a\r"])
    assert_evaluates_to(spark, csv_fields.split_record, expected | malformed)


def test_samples_cover_their_range_and_are_independent_of_partitioning(spark):
    sampler = UniformSampler(3, col("id"))
    start = lit(date(2024, 2, 28))
    end = lit(date(2024, 3, 1))
    columns = (
        sampler.integer("a", 1, 3),
        sampler.price("b", 500, 501),
        sampler.date("c", start, end),
    )
    samples = [
        spark.range(500, numPartitions=n).select("id", *columns).collect()
        for n in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert len({tuple(row[1:]) for row in samples[0]}) == 3 * 2 * 3


def test_sampling_empty_date_range_returns_start_date(spark):
    start = date(2024, 3, 1)
    sampled_date = UniformSampler(0, col("id")).date(
        "a", lit(start), lit(date(2024, 1, 1))
    )
    assert {row[0] for row in spark.range(20).select(sampled_date).collect()} == {start}
