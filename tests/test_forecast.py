"""The demand forecast on hand-written weeks."""

import datetime as dt

import pytest

from ordersmith.plans.forecast import weekly_forecast


@pytest.mark.parametrize("as_of, last", [("2025-07-01", 8.0), ("2025-07-06", 2.0)])
def test_only_complete_weeks_count(spark, as_of, last):
    days = [(dt.date(2025, 6, 16), 4), (dt.date(2025, 6, 23), 5), (dt.date(2025, 6, 29), 3), (dt.date(2025, 6, 30), 2)]
    feeds = spark.createDataFrame([("A", 1, 2, "CTN", d, q) for d, q in days],
                                  "supplier_item_code string, bill_to long, business_outlet long, uom string, "
                                  "day date, quantity_required int")
    row = weekly_forecast(feeds, as_of, weeks=2).first()
    before = 4.0 if last == 8.0 else 8.0
    assert row.last_week_quantity == last and row.target_week == dt.date(2025, 7, 7)
    assert row.forecast_quantity == pytest.approx((2 * last + before) / 3)
