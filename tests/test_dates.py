from datetime import date

from stitchplan.functions.dates import month_start_before


def test_month_start_before_handles_year_boundary():
    assert month_start_before(date(2024, 10, 31), 2) == date(2024, 8, 1)
    assert month_start_before(date(2025, 1, 15), 1) == date(2024, 12, 1)
