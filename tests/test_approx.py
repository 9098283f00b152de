"""Approximate distinct counts and quantiles against exact answers."""

import math

from pyspark.sql import functions as F
from shoplake.plans import reports


def test_daily_uv_within_two_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = {r.day: r.devices for r in reports.approx_daily_uv(spark, base).collect()}
    lines = reports.common.Layers(spark, base).parsed_logs().where("valid")
    exact = {r.day: r.n for r in lines.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day"))
             .agg(F.count_distinct("mid").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.02 * n
