"""Order-line and payment joins, lookups and order statistics."""

from decimal import Decimal

from shoplake.plans import reports, stats
from tests.builders import ORDER_RULES, change, text_time, write_changes, write_logs, write_rules


def _order(cid, oid, t, user=1, province=None, total="10.00"):
    return change(cid, "order_info", "c", after={"id": oid, "user_id": user, "province_id": province,
                                                 "order_status": "1001", "total_amount": total,
                                                 "create_time": text_time(t)})


def _line(cid, did, oid, t, sku=1, price="10.50", num=1, split="10.50", name="line"):
    return change(cid, "order_detail", "c", after={"id": did, "order_id": oid, "sku_id": sku, "sku_name": name,
                                                   "order_price": price, "sku_num": num,
                                                   "split_total_amount": split, "create_time": text_time(t)})


def _pay(cid, pid, oid, t, total="21.00"):
    return change(cid, "payment_info", "c", after={"id": pid, "order_id": oid, "user_id": 1,
                                                   "total_amount": total, "create_time": text_time(t)})


def test_product_and_province_amounts(spark, tables_dir):
    write_rules(spark, tables_dir, ORDER_RULES)
    write_logs(spark, tables_dir, [])
    rows = [_order(1, 100, 10), _line(2, 1, 100, 10, price="10.50", num=2, split="10.40"),
            _line(3, 2, 100, 11, price="10.50", num=3, split="10.40")]
    write_changes(spark, tables_dir, rows)
    ps = stats.product_stats(spark, tables_dir).collect()
    assert len(ps) == 1
    p = ps[0]
    assert (p.order_amount, p.order_sku_num, p.order_ct, p.display_ct, p.payment_amount) == (
        Decimal("21.00"), 5, 1, 0, Decimal("0.00"))
    pv = stats.province_stats(spark, tables_dir).collect()
    assert [(r.order_amount, r.order_count) for r in pv] == [(Decimal("20.80"), 1)]
    hg = reports.hourly_gmv(spark, tables_dir).collect()
    assert [(r.orders, r.lines, r.amount) for r in hg] == [(1, 2, Decimal("20.80"))]


def test_serving_on_empty_day(spark, tables_dir):
    write_rules(spark, tables_dir, ORDER_RULES)
    write_logs(spark, tables_dir, [])
    write_changes(spark, tables_dir, [_order(1, 100, 10), _line(2, 1, 100, 10)])
    assert [tuple(r) for r in stats.daily_gmv(spark, tables_dir, day=20260101).collect()] == [(20260101, Decimal("0.00"))]
    assert [tuple(r) for r in stats.daily_gmv(spark, tables_dir, day=20260302).collect()] == [(20260302, Decimal("10.50"))]
    top = stats.top_brands(spark, tables_dir, day=20260302).collect()
    assert [(r.rank, r.tm_name, r.order_amount) for r in top] == [(1, None, Decimal("10.50"))]
