from decimal import Decimal
from fractions import Fraction
from random import Random

from tests import row_model
from tests.support import assert_same_rows
from tillhouse.functions import parsing
from tillhouse.functions.numbers import exact_mean

EDGE_NUMBERS = [
    *[
        "0",
        "-0",
        "+7",
        " 2.9 ",
        "-2.9",
        ".5",
        "5.",
        ".",
        "",
        "-",
        "1e",
        "e1",
        "1e+2",
        "1E-2",
        "1 2",
        "1\n",
        "0x10",
    ],
    *[
        "2147483647.999",
        "2147483648",
        "-2147483648.9",
        "-2147483649",
        "2." + "9" * 60,
        "0" * 70 + "1",
    ],
    *[
        "0.0000005",
        "0.00000049" + "9" * 50,
        "-0.0000005",
        "999999999999.9999994",
        "999999999999.9999995",
    ],
    *[
        "0e999999999999",
        "1e-999999999999",
        "1e999999999999",
        "1" + "0" * 60 + "e-60",
        "0." + "0" * 60 + "1e61",
    ],
]


def convert_or_none(convert, text):
    try:
        return convert(text)
    except ValueError:
        return None


def test_numeric_parsing_matches_exact_fractions(spark):
    rng = Random(3)
    texts = EDGE_NUMBERS + [
        "".join(rng.choices("00112599..e-+ ", k=rng.randint(1, 14)))
        for _ in range(4000)
    ]
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).selectExpr("text", parsing.truncated_int("text"), parsing.amount("text"))
    expected = [
        (
            text,
            convert_or_none(row_model.quantity, text),
            convert_or_none(row_model.amount, text),
        )
        for text in texts
    ]
    assert_same_rows(parsed_df, expected)


def test_exact_mean_avoids_double_rounding_for_large_counts(spark):
    trillion = 10**12
    just_below_half = Decimal("1.005") * trillion - Decimal("0.000001")
    cases = [
        (just_below_half, trillion),
        (-just_below_half, trillion),
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
    ]
    totals_df = spark.createDataFrame(
        [*cases, (None, 0)], "total decimal(28,6), n bigint"
    )
    means = [
        row[0] for row in totals_df.select(exact_mean("total", "n", 28, 2)).collect()
    ]
    assert means == [
        *(row_model.round_half_up(Fraction(total) / n, 2) for total, n in cases),
        None,
    ]
    assert means[:4] == [
        Decimal("1.00"),
        Decimal("-1.00"),
        Decimal("1.01"),
        Decimal("-1.01"),
    ]
