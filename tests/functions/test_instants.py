from datetime import UTC, date, datetime

from pyspark.sql.functions import lit

from tests.support.results import evaluate_expression
from tonewright.functions.instants import seconds_between, utc_date

MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)


def test_utc_date_rolls_over_at_utc_midnight(spark):
    timestamps = [
        MIDNIGHT,
        datetime(2024, 2, 29, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    dates = evaluate_expression(
        spark, utc_date("value"), [*timestamps, None], "timestamp"
    )
    assert dates == [date(2024, 3, 1), date(2024, 2, 29), date(1969, 12, 31), None]


def test_seconds_between_preserves_fraction_and_sign(spark):
    end_times = [
        datetime(2024, 3, 1, 0, 0, 59, 900_000, UTC),
        datetime(2024, 2, 29, 23, 59, tzinfo=UTC),
        None,
    ]
    assert evaluate_expression(
        spark, seconds_between(lit(MIDNIGHT), "value"), end_times, "timestamp"
    ) == [59.9, -60.0, None]
