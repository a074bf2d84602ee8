"""Check the column expressions against Python's date and rounding semantics."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from dockcast import horizon
from dockcast.functions import dates, keys, quantities
from dockcast.settings import GROUP_LABELS
from tests.builders import at, jan


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema: str, rows: list) -> list:
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in spark.createDataFrame(rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_sample_day_is_same_weekday_in_week_before_run(evaluate):
    run_dates = [date(2023, 12, 25) + timedelta(days=offset) for offset in range(14)]
    date_pairs = [
        (run_date + timedelta(days=lead_days), run_date)
        for run_date in run_dates
        for lead_days in range(15)
    ]
    sample_days = evaluate(
        dates.sample_day("target", "run"), "target date, run date", date_pairs
    )
    for (target_date, run_date), day in zip(date_pairs, sample_days):
        assert day.weekday() == target_date.weekday()
        assert (
            day.isocalendar()[:2] == (run_date - timedelta(weeks=1)).isocalendar()[:2]
        )
        assert day in horizon.sample_days(run_date, (target_date - run_date).days)


def test_demand_covers_one_more_day_than_report():
    assert horizon.demand_days(jan(19), 3) == [jan(19), jan(20), jan(21), jan(22)]
    assert horizon.report_days(jan(19), 3) == [jan(19), jan(20), jan(21)]
    assert horizon.sample_days(jan(19), 3) == [jan(8), jan(12), jan(13), jan(14)]
    assert horizon.report_days(jan(19), 0) == []


def test_day_spine_is_null_for_non_positive_length(evaluate):
    spines = evaluate(dates.day_spine(lit(jan(31)), "days"), "days int", [2, 1, 0, -1])
    assert spines == [[jan(31), date(2024, 2, 1)], [jan(31)], None, None]


@pytest.mark.parametrize(
    ("selector", "text"), [("d", "05"), ("M", "03"), ("Y", "0987")]
)
def test_date_parts_are_zero_padded_strings(evaluate, selector, text):
    assert evaluate(
        dates.date_part("day", selector), "day date", [date(987, 3, 5), None]
    ) == [text, None]


def test_unknown_date_part_raises(spark):
    with pytest.raises(ValueError, match="d, m, y"):
        dates.date_part("day", "h")


def test_parse_iso_date_requires_full_match_on_first_ten_characters(evaluate):
    valid = ["2024-01-08", "2024-1-8", "2024-01-08 00:00:00", "2024-01-08T99"]
    invalid = [
        "2024-1-8 00:00:00",
        "1/8/24",
        "2024-02-30",
        "0000-01-08",
        "2024-1-8\n",
        " 2024-1-8",
        "2024",
        "",
        None,
    ]
    assert evaluate(dates.parse_iso_date("text"), "text string", valid + invalid) == [
        jan(8)
    ] * len(valid) + [None] * len(invalid)


def test_weekday_names_and_day_labels(evaluate):
    assert evaluate(dates.weekday_name("day"), "day date", [jan(8), jan(14), None]) == [
        "Monday",
        "Sunday",
        None,
    ]
    assert evaluate(dates.day_label("day"), "day date", [jan(8), None]) == [
        "date_2024_01_08",
        None,
    ]
    assert dates.day_column_name(jan(8)) == "date_2024_01_08"


@pytest.mark.usefixtures("daylight_saving")
@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (dates.cutoff_time, " 02:30"),
        (dates.cutoff_day, date(2024, 3, 31)),
        (dates.cutoff_hour, at("2024-03-31 02:00")),
        (dates.cutoff_minute, at("2024-03-31 02:30")),
    ],
)
def test_cutoff_in_dst_gap_is_not_shifted(evaluate, function, expected):
    cutoffs = [at("2024-03-31 02:30:59.999999"), None]
    assert evaluate(function("cutoff"), "cutoff timestamp_ntz", cutoffs) == [
        expected,
        None,
    ]


def test_package_keys_collide_without_separator(evaluate):
    ids = [(1, 23), (12, 3), (1, None), (None, 1)]
    assert evaluate(keys.package_key("s", "p"), "s long, p int", ids) == [
        "123",
        "123",
        None,
        None,
    ]
    assert evaluate(keys.package_key("s", "p", ":"), "s long, p int", ids) == [
        "1:23",
        "12:3",
        None,
        None,
    ]


def test_warehouse_code_trims_only_trailing_spaces(evaluate):
    codes = ["WH0  ", " WH0", "WH0\t", "WH0\u00a0"]
    assert evaluate(keys.warehouse_code("code"), "code string", codes) == [
        "WH0",
        *codes[1:],
    ]


def test_group_label_maps_only_exact_matches(evaluate):
    names = [
        "PREMIUM-SAME",
        "PREMIUM-NEXT",
        "PREMIUM-TWO",
        "STANDARD",
        "ECONOMY",
        "standard",
        "SAME",
        None,
    ]
    labels = evaluate(keys.group_label("name", GROUP_LABELS), "name string", names)
    assert labels == [
        "SAME",
        "PREMIUM",
        "PREMIUM-TWO",
        "STANDARD",
        "ECONOMY",
        None,
        None,
        None,
    ]


def test_amounts_are_rounded_half_to_even(evaluate):
    amounts = [
        0.5,
        1.5,
        2.5,
        -0.5,
        -2.5,
        0.49999999999999994,
        2.0**52 + 1,
        2.0**63 - 1024,
        -(2.0**63),
    ]
    assert evaluate(quantities.whole("amount"), "amount double", amounts) == [
        round(amount) for amount in amounts
    ]


def test_non_finite_and_out_of_range_amounts_become_null(evaluate):
    amounts = [None, float("nan"), float("inf"), float("-inf"), 2.0**63, -1e19]
    assert evaluate(quantities.whole("amount"), "amount double", amounts) == [
        None
    ] * len(amounts)


def test_allocation_computes_ratio_before_multiplying(evaluate):
    packages = quantities.allocate_packages("value", quantities.ratio("part", "total"))
    assert evaluate(
        packages, "value double, part long, total long", [(45.0, 7, 10), (45.0, 0, 0)]
    ) == [31, None]


def test_packages_to_units_rounds_result(evaluate):
    units = quantities.packages_to_units("packages", lit(1.5))
    assert evaluate(units, "packages long", [3, 5, None, 2**63 - 1]) == [
        4,
        8,
        None,
        None,
    ]
