from datetime import UTC, datetime

import pytest

from frostline.functions import dates, numbers
from frostline.functions.literals import sql_literal, sql_literal_list
from tests.building import values


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def convert(spark, request):
    """Yield a helper that evaluates an expression builder on input strings, with ANSI mode on and off."""

    def evaluate(build_expr, texts):
        cells_df = spark.range(1).selectExpr(
            f"posexplode(array({sql_literal_list(texts)})) AS (place, cell)"
        )
        return dict(
            zip(
                texts,
                values(
                    cells_df.selectExpr("*", f"{build_expr('cell')} AS out"),
                    "out",
                    by="place",
                ),
                strict=True,
            )
        )

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield evaluate
    spark.conf.unset("spark.sql.ansi.enabled")


NON_NUMERIC_CASES = dict.fromkeys(
    [
        "+5",
        ".5",
        "5.",
        "NaN",
        "",
        " ",
        "true",
        "1,5",
        "−3",
        "٣",
        "5\u2028",
        "1e",
        "0x1F",
    ]
)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            numbers.number,
            {
                "5": 5,
                " -2.50\t": -2.5,
                "1.5e2": 150,
                "25E-1": 2.5,
                "0.0000005": 0.000001,
                "007": 7,
            },
        ),
        (numbers.number, NON_NUMERIC_CASES),
        (
            numbers.number,
            {
                "999999999999": 999999999999,
                "1e12": None,
                "1e999999999999": None,
                "1e-99999999": 0,
                "0e50": 0,
            },
        ),
        (
            numbers.TO_WHOLE.of_cell,
            {
                "2.5": 3,
                "-2.5": -3,
                "2.4999999": 2,
                "2147483647": 2147483647,
                "2147483648": None,
            },
        ),
        (
            numbers.KMH_TO_MS.of_cell,
            {"0.18": 0.1, "0.1799999": 0, "-0.54": -0.2, "36": 10, "1e20": None},
        ),
        (
            numbers.METRES_TO_CM.of_cell,
            {"0.1235": 12.4, "0.12349999": 12.3, "1e10": None},
        ),
        (
            dates.iso_date,
            {
                "2020-02-29": "2020-02-29",
                "2023-02-29": None,
                "2023-2-1": None,
                "2023-02-01T00:00": None,
            },
        ),
        (
            dates.iso_date,
            dict.fromkeys([" 2023-02-01", "2023-02-01\n", "0000-01-01", "2023"]),
        ),
    ],
)
def test_cells_convert_exactly_or_become_null(convert, function, expected):
    assert convert(function, list(expected)) == expected


@pytest.mark.parametrize(
    "conversion",
    [numbers.UNCHANGED, numbers.TO_WHOLE, numbers.KMH_TO_MS, numbers.METRES_TO_CM],
)
def test_json_array_parsing_matches_elementwise_parsing(convert, conversion):
    simple_cells = (
        "0, -0.0, null, 2.5, -2.5, 0.0005, 0.0000005, 2.4999999, 999999999.999999999"
    )
    edge_cases = [
        "9999999999.5",
        "999999999999.9999995",
        "1e3",
        '"+5"',
        '" 5"',
        "true",
        "[1]",
        "[]",
        "{}",
    ]
    arrays = [
        "[]",
        "[[1]]",
        f"[{simple_cells}]",
        *(f"[{simple_cells}, {edge_case}]" for edge_case in edge_cases),
    ]
    element_lambda = f"text -> {numbers.number('text', conversion.decimal_type)}"

    def build_comparison_expr(cell):
        array_expr = numbers.parse_decimal_array(
            f"parse_json({cell})", conversion.decimal_type
        )
        return f"{array_expr} = transform(CAST(parse_json({cell}) AS array<string>), {element_lambda})"

    assert convert(build_comparison_expr, arrays) == dict.fromkeys(arrays, True)


def test_date_from_parts_requires_digits_and_valid_date(convert):
    expected = {"2020/2/29": "2020-02-29", "02023/002/01": "2023-02-01"}
    expected |= dict.fromkeys(
        [
            "2023/2/30",
            "2023/13/1",
            "2023/ 2/1",
            "2023/2/1.0",
            "0/1/1",
            "99999999999/1/1",
            "2023//1",
        ]
    )
    parts = [f"split(cell, '/')[{i}]" for i in range(3)]
    assert convert(lambda _: dates.date_from_parts(*parts), list(expected)) == expected


def test_sql_literals_escape_quotes_and_backslashes(convert):
    texts = ["it's", "back\\slash", "two\nlines", "'; DROP", "°C", "${spark.app.name}"]
    assert convert(lambda cell: f"hex({cell})", texts) == {
        text: text.encode().hex().upper() for text in texts
    }


def test_local_time_ignores_session_time_zone(spark):
    # 06:30 UTC falls in New York's ambiguous hour on this date, when daylight saving time ends.
    instant = sql_literal(datetime(2022, 11, 6, 6, 30, 59, tzinfo=UTC))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local_time_df = spark.range(1).selectExpr(
            f"{dates.local_minute(instant, 'Etc/GMT-3')} AS minute"
        )
        assert values(local_time_df, "minute") == ["2022-11-06 09:30"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
