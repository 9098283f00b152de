"""Questions across layers and the stored warehouse, on rows made up for the
tests."""

import datetime as dt

import pytest

from shoplake import config
from shoplake.operators import logs as log_ops
from shoplake.operators import recommendations
from shoplake.plans import common, insights, logs, warehouse
from tests.builders import (ORDER_RULES, at, change, log_line, text_time, write_changes, write_logs,
                            write_rules, write_words)

DAY = 86_400
FIRST = dt.date(2026, 3, 2)
FIRST_MIDNIGHT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_retention_counts_returning_devices(spark, tables_dir):
    visits = [("a", 0), ("b", 0), ("a", DAY), ("a", 3 * DAY), ("b", 3 * DAY), ("c", DAY), ("A", DAY)]
    write_logs(spark, tables_dir, [log_line(m, at(t), page_id="home") for m, t in visits])
    found = insights.device_retention(spark, tables_dir)
    assert rows(found, "cohort_day", "day_offset", "devices", "active", "retention") == [
        (FIRST, 0, 2, 2, 1.0), (FIRST, 1, 2, 1, 0.5), (FIRST, 3, 2, 2, 1.0),
        (FIRST + dt.timedelta(days=1), 0, 2, 2, 1.0)]


SEARCH = {"last_page_id": "search", "item_type": "keyword"}


def test_sessions_and_keyword_conversion(spark, tables_dir):
    write_logs(spark, tables_dir, [
        log_line("m", at(5), page_id="cart", last_page_id="home", during_time=3),  # before the first entry
        log_line("m", at(7200), page_id="home", during_time=4),
        log_line("m", at(9000), page_id="good_list", item="red ring red", uid="7", **SEARCH),
        log_line("m", at(9001), page_id="good_detail", last_page_id="good_list"),
        log_line("m", at(90_000), page_id="good_list", item="red", **SEARCH),  # a day later, in the same visit
        log_line("m", at(90_001), page_id="payment", last_page_id="trade"),
        log_line("m", at(90_002), page_id="home"),
        log_line("m", at(90_003), page_id="good_detail", last_page_id="home")])
    write_words(spark, tables_dir, ["x"])
    found = insights.visit_sessions(spark, tables_dir)
    assert rows(found, "visit_id", "uid", "start_ts", "end_ts", "pages", "dur_sum", "path", "paid") == [
        (1, None, at(5), at(5), 1, 3, ["cart"], False),
        (2, "7", at(7200), at(90_001), 5, 4, ["home", "good_list", "good_detail", "good_list", "payment"], True),
        (7, None, at(90_002), at(90_003), 2, 0, ["home", "good_detail"], False)]
    found = insights.keyword_conversion(spark, tables_dir)
    assert rows(found, "keyword", "searches", "viewed", "paid", "view_rate") == [
        ("red", 2, 1, 1, 0.5), ("ring", 1, 1, 0, 1.0)]


@pytest.fixture()
def shop(spark, tables_dir):
    """Two orders of SKUs 1 and 2, one of them paid, and one order of SKU 1."""
    changes, n = [], 10
    for order, skus in ((1, (1, 2)), (2, (1, 2, 1)), (3, (1,))):
        day = (order - 1) * DAY
        changes.append(change(n, "order_info", "c", after={
            "id": order, "user_id": 5, "province_id": 1, "order_status": "1001", "total_amount": "9.00",
            "create_time": text_time(day + 10)}))
        for sku in skus:
            n += 1
            changes.append(change(n, "order_detail", "c", after={
                "id": n, "order_id": order, "sku_id": sku, "sku_name": "line", "order_price": "3.00", "sku_num": 1,
                "split_total_amount": "3.00", "create_time": text_time(day + 11)}))
        n += 1
    changes.append(change(90, "payment_info", "c", after={"id": 1, "order_id": 1, "user_id": 5, "total_amount": "9.00",
                                                          "create_time": text_time(60)}))
    catalog = [change(1, "sku_info", "r", after={"id": 1, "spu_id": 1, "price": "3.00", "sku_name": "Red Ring red",
                                                 "tm_id": 1, "category3_id": 1}),
               change(2, "sku_info", "u", before={"id": 1}, after={"id": 1, "spu_id": 1, "price": "4.00",
                                                                   "sku_name": "Red Ring red", "tm_id": 1}),
               change(3, "sku_info", "r", after={"id": 9}), change(4, "sku_info", "d", before={"id": 9}),
               change(5, "sku_info", "c", after={"id": 9})]
    write_changes(spark, tables_dir, changes, catalog)
    write_rules(spark, tables_dir, ORDER_RULES)
    write_words(spark, tables_dir, ["x"])
    display = [{"display_type": "promotion", "item": "1", "item_type": "sku_id", "order": 1, "pos_id": 1}] * 2
    write_logs(spark, tables_dir, [log_line("m", at(1), page_id="home", displays=display),
                                   log_line("m", at(2), page_id="good_detail", last_page_id="home", item="1",
                                            item_type="sku_id"),
                                   log_line("m", at(DAY), start={"entry": "icon"})])
    return tables_dir


def test_funnel_and_pairs(spark, shop):
    found = insights.sku_funnel_daily(spark, shop)
    assert rows(found.where("sku_id = 1"), "day", "displays", "detail_views", "carts", "orders", "payments",
                "view_rate", "cart_rate", "order_rate", "payment_rate") == [
        (FIRST, 2, 1, 0, 1, 1, 0.5, 0.0, None, 1.0),
        (FIRST + dt.timedelta(days=1), 0, 0, 0, 1, 0, None, None, None, 0.0),
        (FIRST + dt.timedelta(days=2), 0, 0, 0, 1, 0, None, None, None, 0.0)]
    found = insights.bought_together(spark, shop)
    assert rows(found, "sku_a", "sku_b", "orders_both", "orders_a", "orders_b", "lift") == [(1, 2, 2, 3, 2, 1.0)]


def test_history_and_product_keywords(spark, shop):
    found = insights.row_history(spark, shop).where("table_name = 'sku_info'")
    assert [(r[0], r[1], r[2], r[3] is None) for r in rows(found, "id", "version", "change_id", "valid_to")] == [
        ("1", 1, 1, False), ("1", 2, 2, True), ("9", 1, 3, False), ("9", 2, 5, True)]
    found = insights.product_keyword_stats(spark, shop)
    assert rows(found, "stt", "keyword", "source", "ct")[:4] == [
        ("2026-03-02 00:00:00", "red", "click", 1), ("2026-03-02 00:00:00", "red", "order", 1),
        ("2026-03-02 00:00:00", "ring", "click", 1), ("2026-03-02 00:00:00", "ring", "order", 1)]


def test_backfill_works_out_shared_results_once(spark, shop, monkeypatch):
    decoded = []
    parse = log_ops.parse_logs
    monkeypatch.setattr(log_ops, "parse_logs", lambda lines: decoded.append(1) or parse(lines))
    layers = warehouse._layers(common.Layers(spark, shop))
    assert len(decoded) == 1
    plans = {name: df._jdf.queryExecution().optimizedPlan().toString() for name, df in layers.items()}
    assert "Window" not in plans["visitor_stats"] + plans["dwm_user_jump_detail"]  # bounces look for a device's next page
    assert "Join" not in plans["dwm_order_wide"] + plans["province_stats"]  # order-wide rows look up dimensions
    assert plans["dwm_payment_wide"].count("Join") == 1


def test_order_lines_are_held_against_the_price_of_their_time(spark, tables_dir):
    def sku(change_id, op, seconds, price=None):
        image = {"id": 7, "price": price}
        number, topic, value, _ = change(change_id, "sku_info", op, **{"before" if op == "d" else "after": image})
        return number, topic, value, FIRST_MIDNIGHT + dt.timedelta(seconds=seconds)

    def line(i, seconds, price, number=2, item=7):
        return change(i, "order_detail", "c", after={"id": i, "sku_id": item, "order_price": price, "sku_num": number,
                                                     "create_time": seconds if seconds is None else text_time(seconds)})
    lines = [line(1, 5, "1.00"), line(2, 10, "2.0"), line(3, 19, "2.50"), line(4, 20, "2.50"), line(5, 20, "3.00", None), line(6, 35, "3.00"),
             line(7, None, "9.00"), line(8, 20, None), line(9, 20, "1.00", item=8)]
    write_changes(spark, tables_dir, lines, [sku(20, "r", 10, "2.00"), sku(21, "u", 20, "2.50"), sku(22, "d", 30)])
    found = rows(insights.price_audit(spark, tables_dir), "detail_id", "catalog_price", "overcharged")
    assert [(i, *[None if v is None else float(v) for v in more]) for i, *more in found] == [
        (1, None, None), (3, 2.0, 1.0), (5, 2.5, None), (6, None, None), (9, None, None)]


def test_orders_count_for_the_last_channel_of_their_buyer(spark, tables_dir):
    write_logs(spark, tables_dir, [log_line("m", at(t), page_id="home", ch=ch, uid=uid) for t, ch, uid in [
        (10, "web", "3"), (20, "app", "3"), (20, "shop", "3"), (30, "web", "3"), (5, None, "4"), (DAY + 9, "web", "4"), (1, "app", "03")]]
        + [log_line("m", at(1), page_id="home", ch="app")])
    orders_ = [(1, 3, 20, "5.00"), (2, 3, 29, "1.00"), (3, 3, DAY, "2.00"), (4, 4, 9, "3.00"), (5, 5, 50, None), (6, None, 50, "4.00"), (7, 3, 9, "6.00"),
               (8, 3, None, "7.00")]
    write_changes(spark, tables_dir, [change(i, "order_info", "c", after={
        "id": i, "user_id": user, "total_amount": amount, "create_time": seconds if seconds is None else text_time(seconds)})
        for i, user, seconds, amount in orders_])
    found = {(r.day.day, r.ch): (r.orders, r.buyers, float(r.amount)) for r in insights.channel_sales(spark, tables_dir).collect()}
    assert found == {(2, "shop"): (2, 1, 6.0), (3, "web"): (1, 1, 2.0), (2, None): (4, 3, 13.0)}


def test_recommendations_are_what_others_ordered_along(spark, tables_dir):
    baskets = {1: (1, [1, 2]), 2: (2, [1, 2, 3]), 3: (3, [1, 3]), 4: (1, [1]), 5: (None, [2, 4]), 6: (4, [5])}  # order: buyer, SKUs
    records = []
    for order, (user, skus) in baskets.items():
        records.append(change(len(records) + 1, "order_info", "c", after={"id": order, "user_id": user, "create_time": text_time(60)}))
        records += [change(len(records) + 1 + i, "order_detail", "c", after={"id": order * 10 + i, "order_id": order, "sku_id": sku,
                                                                            "create_time": text_time(60)}) for i, sku in enumerate(skus)]
    write_changes(spark, tables_dir, records)
    write_rules(spark, tables_dir, ORDER_RULES)
    # together: 1 and 2 twice, 1 and 3 twice, 2 and 3 once, 2 and 4 once
    wanted = [(1, 1, 3, 3), (1, 2, 4, 1), (2, 1, 4, 1), (3, 1, 2, 3)]
    assert rows(insights.recommend_products(spark, tables_dir), "user_id", "rank", "sku_id", "score") == wanted
    assert rows(insights.recommend_products(spark, tables_dir, n=1), "user_id", "sku_id") == [(1, 3), (2, 4), (3, 2)]


def test_recommendations_read_long_lists_only_as_far_as_needed(spark, monkeypatch):
    """SKU 0 has 60 partners and 80 owners; the results are those of whole lists."""
    owned = {(user, 0) for user in range(80)} | {(user, 1 + user % 60) for user in range(0, 80, 3)} | {(99, sku) for sku in range(12)}
    together = {(0, sku): 1 + 240 // sku for sku in range(1, 61)} | {(sku, sku + 1): 1 + sku % 4 for sku in range(1, 60)}
    both_ways = together | {(b, a): count for (a, b), count in together.items()}
    wanted, sizes = [], []
    for user in {user for user, _ in owned}:
        scores = {}
        for (owns, sku), count in both_ways.items():
            if (user, owns) in owned and (user, sku) not in owned:
                scores[sku] = scores.get(sku, 0) + count
        best = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:2]
        wanted += [(user, rank, sku, score) for rank, (sku, score) in enumerate(best, 1)]
    stored = config.stored

    def counted(df, name, *more):
        table = stored(df, name, *more)
        sizes.append(table.count() if name == "candidates" else 0)
        return table
    monkeypatch.setattr(config, "stored", counted)
    found = recommendations.best_partners(
        spark.createDataFrame(sorted(owned), "user_id long, sku_id long"),
        spark.createDataFrame([(*pair, count) for pair, count in both_ways.items()], "owns long, sku_id long, orders_both long"), 2)
    assert rows(found, "user_id", "rank", "sku_id", "score") == sorted(wanted, key=str)
    assert 0 < sum(sizes) < 80 * 60 / 4
