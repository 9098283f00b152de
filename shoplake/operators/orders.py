"""Order facts: typed insert images, the order-line interval join, the
order-wide row with its dimension lookups, and the payment-wide join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import age_in_periods, parse_date, parse_datetime
from shoplake.operators.dimensions import dimension_view

MONEY = "decimal(16,2)"

ORDER_FIELDS = {
    "id": "bigint", "province_id": "bigint", "user_id": "bigint", "order_status": "string",
    "total_amount": MONEY, "activity_reduce_amount": MONEY, "coupon_reduce_amount": MONEY,
    "original_total_amount": MONEY, "feight_fee": MONEY, "expire_time": "string",
    "create_time": "string", "operate_time": "string",
}
DETAIL_FIELDS = {
    "id": "bigint", "order_id": "bigint", "sku_id": "bigint", "sku_name": "string",
    "order_price": MONEY, "sku_num": "bigint", "create_time": "string",
    "split_total_amount": MONEY, "split_activity_amount": MONEY, "split_coupon_amount": MONEY,
}
PAYMENT_FIELDS = {
    "id": "bigint", "order_id": "bigint", "user_id": "bigint", "total_amount": MONEY,
    "subject": "string", "payment_type": "string", "create_time": "string",
    "callback_time": "string",
}

ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "sku_num", "province_id", "user_id", "spu_id", "tm_id",
    "category3_id", "order_price", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "feight_fee", "split_feight_fee",
    "split_activity_amount", "split_coupon_amount", "split_total_amount", "sku_name",
    "order_status", "expire_time", "create_time", "operate_time", "create_date", "create_hour",
    "province_name", "province_area_code", "province_iso_code", "province_3166_2_code",
    "user_gender", "user_age", "spu_name", "tm_name", "category3_name",
]

PAYMENT_WIDE_COLUMNS = [
    "payment_id", "detail_id", "order_id", "user_id", "total_amount", "subject", "payment_type",
    "payment_create_time", "callback_time", "order_create_time", "sku_id", "sku_num",
    "province_id", "spu_id", "tm_id", "category3_id", "order_price", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "feight_fee", "split_feight_fee",
    "split_activity_amount", "split_coupon_amount", "split_total_amount", "sku_name",
    "order_status", "province_name", "province_area_code", "province_iso_code",
    "province_3166_2_code", "user_gender", "user_age", "spu_name", "tm_name", "category3_name",
]


def typed_image(images: DataFrame, fields: dict[str, str], image: str = "img") -> DataFrame:
    """Read the listed keys of a string-map image with types; values that do
    not parse become null (money is exact decimal, never double)."""
    cols = []
    for name, typ in fields.items():
        value = F.col(image).getItem(name)
        cols.append((value if typ == "string" else value.try_cast(typ)).alias(name))
    keep = [c for c in images.columns if c != image]
    return images.select(*keep, *cols)


def interval_join(left: DataFrame, right: DataFrame, on: Column, left_time: str,
                  right_time: str, lower_ms: int, upper_ms: int, closed: str = "both",
                  how: str = "inner") -> DataFrame:
    """Equi-join plus ``left_time + lower <= right_time <= left_time + upper``.

    ``closed`` ('both', 'left', 'right', 'neither') says which bounds are
    included.  Null times never match.  The bounds are written as interval
    arithmetic on the time columns, which is also the form Structured
    Streaming needs to bound the join state with watermarks.
    """
    lo = F.col(left_time) + F.make_dt_interval(secs=F.lit(lower_ms / 1000.0).cast("decimal(18,6)"))
    hi = F.col(left_time) + F.make_dt_interval(secs=F.lit(upper_ms / 1000.0).cast("decimal(18,6)"))
    rt = F.col(right_time)
    low_ok = rt >= lo if closed in ("both", "left") else rt > lo
    high_ok = rt <= hi if closed in ("both", "right") else rt < hi
    return left.join(right, on & low_ok & high_ok, how)


def orders_from_images(images: DataFrame) -> DataFrame:
    """order_info insert images to typed orders with ``order_ts``."""
    typed = typed_image(images, ORDER_FIELDS)
    return typed.withColumn("order_ts", parse_datetime("create_time"))


def lines_from_images(images: DataFrame) -> DataFrame:
    typed = typed_image(images, DETAIL_FIELDS)
    return typed.withColumn("detail_ts", parse_datetime("create_time"))


def payments_from_images(images: DataFrame) -> DataFrame:
    typed = typed_image(images, PAYMENT_FIELDS)
    return typed.withColumn("payment_ts", parse_datetime("create_time"))


def join_order_lines(orders: DataFrame, lines: DataFrame, lower_ms: int = -5000,
                     upper_ms: int = 5000, closed: str = "both") -> DataFrame:
    """Pairs of (order, line) with line.order_id = order.id and the line's
    creation time within [lower, upper] of the order's.

    Order columns keep their names; line columns are prefixed ``d_``.
    """
    o = orders.select(*[F.col(c) for c in orders.columns])
    d = lines.select(*[F.col(c).alias("d_" + c) for c in lines.columns])
    return interval_join(o, d, F.col("id") == F.col("d_order_id"), "order_ts", "d_detail_ts",
                         lower_ms, upper_ms, closed)


def order_wide_base(pairs: DataFrame, *more: str) -> DataFrame:
    """The 12 order columns and the line's columns of a matched pair, and the
    columns ``more``; the wide row's ``create_time`` is the order's."""
    return pairs.select(
        F.col("d_id").alias("detail_id"), F.col("id").alias("order_id"),
        F.col("d_sku_id").alias("sku_id"), F.col("d_sku_num").alias("sku_num"),
        "province_id", "user_id", F.col("d_order_price").alias("order_price"),
        "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
        "original_total_amount", "feight_fee", F.lit(None).cast(MONEY).alias("split_feight_fee"),
        F.col("d_split_activity_amount").alias("split_activity_amount"),
        F.col("d_split_coupon_amount").alias("split_coupon_amount"),
        F.col("d_split_total_amount").alias("split_total_amount"),
        F.col("d_sku_name").alias("sku_name"), "order_status", "expire_time", "create_time",
        "operate_time",
        F.date_format("order_ts", "yyyy-MM-dd").alias("create_date"),
        F.date_format("order_ts", "HH").alias("create_hour"),
        "order_ts", *more)


# Typed dimension views used by the lookups: {table: {attribute: type}}.
DIMENSIONS = {
    "dim_user_info": {"gender": "string", "birthday": "string"},
    "dim_base_province": {"name": "string", "area_code": "string", "iso_code": "string",
                          "iso_3166_2": "string"},
    "dim_sku_info": {"spu_id": "bigint", "tm_id": "bigint", "category3_id": "bigint",
                     "sku_name": "string", "price": MONEY},
    "dim_spu_info": {"spu_name": "string"},
    "dim_base_trademark": {"tm_name": "string"},
    "dim_base_category3": {"name": "string"},
}


def user_ages(dims: DataFrame, as_of) -> DataFrame:
    """User dimension with age in whole 365-day periods as of ``as_of``."""
    users = dimension_view(dims, "dim_user_info", DIMENSIONS["dim_user_info"])
    birthday = parse_date("birthday")
    return users.select(F.col("id").alias("user_id"), "gender", birthday.alias("birthday"),
                        age_in_periods(birthday, F.lit(as_of).cast("date")).alias("user_age"))


def _lookup(df: DataFrame, dim: DataFrame, key: str, attrs: dict[str, str], flag: str) -> DataFrame:
    """Left lookup of ``dim`` rows (``id`` plus attributes) by ``key``; the
    column ``flag`` says whether there was one.  Adaptive execution broadcasts
    a dimension that turns out small."""
    d = dim.select(F.col("id").alias("__id"), F.lit(True).alias(flag),
                   *[F.col(src).alias(dst) for src, dst in attrs.items()])
    out = df.join(d, F.col(key) == F.col("__id"), "left").drop("__id")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def product_dimension(dims: DataFrame) -> DataFrame:
    """SKUs with the attributes of their SPU, brand and category, and the
    ``hit_*`` flags of those lookups."""
    def view(table: str) -> DataFrame:
        return dimension_view(dims, table, DIMENSIONS[table])
    skus = view("dim_sku_info").select("id", "spu_id", "tm_id", "category3_id", "sku_name")
    skus = _lookup(skus, view("dim_spu_info"), "spu_id", {"spu_name": "spu_name"}, "hit_spu")
    skus = _lookup(skus, view("dim_base_trademark"), "tm_id", {"tm_name": "tm_name"}, "hit_brand")
    return _lookup(skus, view("dim_base_category3"), "category3_id", {"name": "category3_name"}, "hit_category3")


def enrich_order_wide(base: DataFrame, dims: DataFrame, as_of) -> DataFrame:
    """Add user, province, SKU, SPU, brand and category attributes.

    The product attributes are joined among the dimensions first, so the
    orders are looked up once by SKU, whose name replaces the line's when
    found.  Misses give nulls.  The boolean ``hit_*`` columns record which
    lookups found a row.
    """
    provinces = dimension_view(dims, "dim_base_province", DIMENSIONS["dim_base_province"])
    users = user_ages(dims, as_of).withColumnRenamed("user_id", "id")
    df = _lookup(base, provinces, "province_id",
                 {"name": "province_name", "area_code": "province_area_code",
                  "iso_code": "province_iso_code", "iso_3166_2": "province_3166_2_code"}, "hit_province")
    df = _lookup(df, users, "user_id", {"gender": "user_gender", "user_age": "user_age"}, "hit_user")
    flags = ["hit_spu", "hit_brand", "hit_category3"]
    names = {c: c for c in ("spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name", *flags)}
    df = _lookup(df, product_dimension(dims), "sku_id", {"sku_name": "__dim_sku_name", **names}, "hit_sku")
    return (df.withColumn("sku_name", F.when(F.col("hit_sku"), F.col("__dim_sku_name")).otherwise(F.col("sku_name")))
            .withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in flags}).drop("__dim_sku_name"))


def payment_wide_pairs(payments: DataFrame, order_wide: DataFrame,
                       lower_ms: int = -15 * 60 * 1000, upper_ms: int = 5000,
                       truncate_to_day: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """Join each payment to the order-wide rows of its order whose creation
    time lies from 15 minutes before to 5 seconds after the payment's
    (inclusive), optionally comparing both times cut to midnight.

    Payment columns are ``payment_id``, ``p_order_id``, ``p_user_id``,
    ``p_total_amount``, ``subject``, ``payment_type``,
    ``payment_create_time``, ``callback_time`` and ``payment_ts``, and the
    payments' columns ``more``; the order-wide columns keep their names.
    """
    p = payments.select(
        F.col("id").alias("payment_id"), F.col("order_id").alias("p_order_id"),
        F.col("user_id").alias("p_user_id"), F.col("total_amount").alias("p_total_amount"),
        "subject", "payment_type", F.col("create_time").alias("payment_create_time"),
        "callback_time", "payment_ts", *more,
        (F.date_trunc("day", "payment_ts") if truncate_to_day else F.col("payment_ts"))
        .alias("__pt"))
    ow = order_wide.withColumn(
        "__ot", F.date_trunc("day", "order_ts") if truncate_to_day else F.col("order_ts"))
    # order time in [payment - 15 min, payment + 5 s] <=> payment time in
    # [order - 5 s, order + 15 min]
    joined = interval_join(ow, p, F.col("order_id") == F.col("p_order_id"), "__ot", "__pt",
                           -upper_ms, -lower_ms)
    return joined.drop("__ot", "__pt")


def payment_wide(payments: DataFrame, order_wide: DataFrame, lower_ms: int = -15 * 60 * 1000,
                 upper_ms: int = 5000, truncate_to_day: bool = False, more: tuple[str, ...] = (),
                 more_of_order: tuple[str, ...] = ()) -> DataFrame:
    """Payment-wide rows: the payment's order_id, user_id and total_amount
    replace the order's; the order's create_time becomes
    ``order_create_time``.  Also keeps ``order_ts`` and ``payment_ts``, the
    columns ``more`` of the payments and ``more_of_order`` of the orders."""
    joined = payment_wide_pairs(payments, order_wide, lower_ms, upper_ms, truncate_to_day, more)
    return joined.select(
        "payment_id", "detail_id", F.col("p_order_id").alias("order_id"),
        F.col("p_user_id").alias("user_id"), F.col("p_total_amount").alias("total_amount"),
        "subject", "payment_type", "payment_create_time", "callback_time",
        F.col("create_time").alias("order_create_time"),
        *[c for c in PAYMENT_WIDE_COLUMNS[10:]], "order_ts", "payment_ts", *more, *more_of_order)


def fill_missing(left: DataFrame, right: DataFrame, key: list[str],
                 columns: list[str]) -> DataFrame:
    """Fill null ``columns`` of ``left`` rows from the ``right`` row with the
    same ``key`` (a left join and a ``coalesce`` per column)."""
    r = right.select(*key, *[F.col(c).alias("__r_" + c) for c in columns])
    joined = left.join(r, key, "left")
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col("__r_" + c)))
    return joined.drop(*["__r_" + c for c in columns])
