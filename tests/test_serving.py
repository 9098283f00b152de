"""Serving queries cut their inputs to one day's windows; the result must
equal serving the full product statistics."""

from shoplake.operators import serving
from shoplake.plans import stats


def test_day_restriction_matches_full_statistics(spark, data_root):
    base = f"{data_root}/sf0.001"
    full = stats.product_stats(spark, base).cache()
    for day in (20260301, 20260302, 20260305, 20260308, 20260309):
        got = stats.daily_gmv(spark, base, day=day).collect()
        want = serving.daily_gmv(full, day).collect()
        assert got == want, day
        got = stats.top_brands(spark, base, day=day, n=10).collect()
        want = serving.top_brands(full, day, 10).collect()
        assert got == want, day
    full.unpersist()


def test_day_window_range_covers_windows_starting_that_day():
    lo, hi = stats.day_window_range(20260305, 100_000)
    assert lo % 100_000 == 0 and (hi - lo) == 86_400_000
    lo, hi = stats.day_window_range(20260305, 7_000)
    assert lo % 7_000 == 0 and hi % 7_000 == 0 and lo >= hi - 86_400_000 - 7_000
