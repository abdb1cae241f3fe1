"""Boundary and edge-case tests for the column expressions."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, transform, xxhash64

from tests.made_up import to_dataframe, stay
from wardlens.functions import bands, csv_fields, draws, money, risk_rule, stays
from wardlens.sources import schemas
from wardlens.sources.literals import create_literal_df


def apply(spark, column_fn, values, data_type) -> dict:
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return dict(df.select("x", column_fn(col("x"))).collect())


def test_age_groups_include_upper_bound(spark):
    expected = {
        None: None,
        0: None,
        0.5: "Child",
        12: "Child",
        12.5: "Teen",
        19: "Teen",
        35: "Young Adult",
    }
    expected |= {50: "Adult", 65: "Middle Age", 66: "Senior", 120: "Senior", 121: None}
    assert apply(spark, bands.age_group, expected, "double") == expected


def test_clip_preserves_nulls(spark):
    expected = {None: None, -1: 0, 0: 0, 95: 95, 96: 95}
    assert apply(spark, lambda x: bands.clip(x, 0, 95), expected, "int") == expected


def test_max_value_falls_into_last_bin(spark):
    expected = {0: 0, 4: 0, 5: 1, 99: 19, 100: 19}
    assert (
        apply(
            spark,
            lambda x: bands.equal_width_bin(x, lit(0), lit(100), 20),
            expected,
            "int",
        )
        == expected
    )
    assert apply(spark, lambda x: bands.equal_width_bin(x, x, x, 20), [7], "int") == {
        7: 0
    }


def test_root_band_is_non_decreasing(spark):
    values = [-(2**63), -10, -9, -1, 0, 1, 3, 4, 10**12, 2**63 - 1]
    actual = list(apply(spark, bands.root_band, values, "bigint").values())
    assert actual == sorted(actual)


def test_stay_length_is_derived_from_dates(spark):
    df = to_dataframe(
        spark,
        "admissions",
        [stay(i, 5, end, length_of_stay=9) for i, end in enumerate([8, 5, 2, None])],
    )
    assert [length for (length,) in df.select(stays.stay_length()).collect()] == [
        3,
        0,
        1,
        None,
    ]


def test_amounts_round_trip_through_units_and_mills(spark):
    edge_cases = ["9999999999.999", "-9999999999.995", "-0.005", "0.29", "-1", "0"]
    amounts_df = spark.range(50_000).select(
        (xxhash64("id") % 10**13).cast("decimal(13,0)") / 1000
    )
    amounts_df = amounts_df.union(
        create_literal_df(
            spark, [(Decimal(text),) for text in edge_cases], "x decimal(13,3)"
        )
    )
    amount = amounts_df[0].cast(money.AMOUNT_TYPE)
    assert amounts_df.filter(
        ~money.combine_units_and_mills(*money.split_units_and_mills(amount)).eqNullSafe(
            amount
        )
    ).isEmpty()


def test_total_in_mills_can_exceed_bigint_range(spark):
    total = money.combine_units_and_mills(lit(9 * 10**18), lit(9 * 10**18 + 1))
    assert spark.range(1).select(total).first()[0] == Decimal("9009000000000000000.001")


def test_ratio_rounding_matches_exact_arithmetic(spark):
    def make_ratio(total, count):
        return money.exact_ratio(lit(Decimal(total)), lit(count).cast("long"))

    rounded_cols = [
        money.round_half_up(make_ratio("2.01", 2)),
        money.round_half_up(make_ratio("-2.01", 2)),
        money.round_half_up(make_ratio("1004999999999.999", 10**12)),
        money.round_half_even(make_ratio("5", 2), 0),
        money.round_half_even(make_ratio("7", 2), 0),
        money.round_half_up(make_ratio("1", 0)),
    ]
    assert list(spark.range(1).select(rounded_cols).first()) == [
        1.01,
        -1.01,
        1.0,
        2.0,
        4.0,
        None,
    ]


def test_risk_rule_sums_stay_and_age_points(spark):
    risk_factors = {
        "diagnosis": "COPD",
        "admission_type": "Emergency",
        "discharge_status": "Left Against Advice",
    }
    lowercase_factors = {name: text.lower() for name, text in risk_factors.items()}
    df = to_dataframe(
        spark,
        "admissions",
        [stay(1, length_of_stay=5, **risk_factors), stay(2, **lowercase_factors)],
    )
    points = risk_rule.stay_points() + risk_rule.age_points(
        risk_rule.impute_age(lit(-1))
    )
    assert [row[0] for row in df.select(points).collect()] == [
        -3600 + 990 + 400 + 1100 + 700 + 1300,
        -3600 + 990,
    ]


def test_weighted_choice_respects_weights_and_seed(spark):
    def sample_choices(seed):
        return [
            row[0]
            for row in spark.range(10_000)
            .select(draws.weighted_choice([3, 0, 1], seed, "id"))
            .collect()
        ]

    counts = Counter(sample_choices(1))
    assert set(counts) == {1, 3}
    assert counts[1] == pytest.approx(7500, abs=220)
    assert sample_choices(1) == sample_choices(1) != sample_choices(2)


@pytest.mark.parametrize("weights", [[], [0, 0], [2, -1]])
def test_weighted_choice_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        draws.weighted_choice(weights, 1, "id")


def test_quotes_must_wrap_whole_fields(spark):
    expected = {
        "a,b": True,
        '"a,""b""",': True,
        '""': True,
        'a"b': False,
        '"a"b': False,
        '"a': False,
        ' "a"': False,
    }
    assert apply(spark, csv_fields.well_quoted, expected, "string") == expected


def test_long_fields_are_parsed_without_truncation(spark):
    text = 'x", ' * 100_000
    line = '1,"' + text.replace('"', '""') + '",None,'
    fields = apply(
        spark,
        lambda x: transform(csv_fields.split_fields(x), csv_fields.field_text),
        [line],
        "string",
    )
    assert fields[line] == ["1", text, None, None]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            schemas.INT,
            {
                "-007": -7,
                "+1": None,
                " 1": None,
                "1\n": None,
                "1.0": None,
                "2147483648": None,
            },
        ),
        (
            schemas.MONEY,
            {
                "-1.5": Decimal("-1.50"),
                "1.": None,
                "1.505": None,
                "1e3": None,
                "10000000000": None,
            },
        ),
        (
            schemas.DATE,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-2-3": None,
                "2024-01-01T": None,
            },
        ),
    ],
)
def test_parse_value_accepts_only_strictly_formatted_values(spark, data_type, expected):
    assert (
        apply(spark, lambda x: csv_fields.parse_value(x, data_type), expected, "string")
        == expected
    )
