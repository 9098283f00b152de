"""Expressions over string maps (row images of change records)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keep_listed_keys(image, column_list) -> Column:
    """Keep the keys of ``image`` that equal an entry of the comma-separated
    ``column_list`` (case-sensitive, untrimmed)."""
    img = F.col(image) if isinstance(image, str) else image
    cols = F.col(column_list) if isinstance(column_list, str) else column_list
    listed = F.split(cols, ",", -1)
    return F.map_filter(img, lambda k, v: F.array_contains(listed, k))


def drop_null_values(image) -> Column:
    img = F.col(image) if isinstance(image, str) else image
    return F.map_filter(img, lambda k, v: v.isNotNull())


def image_long(image: str, key: str) -> Column:
    return F.col(image).getItem(key).try_cast("bigint")


def image_money(image: str, key: str) -> Column:
    return F.col(image).getItem(key).try_cast("decimal(16,2)")
