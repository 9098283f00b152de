"""Log cleaning, visits, bounces and searches on small hand-built logs."""

from shoplake.plans import logs, reports, stats
from tests.builders import at, log_line, write_logs, write_words


def _ids(df, col="line_id"):
    return sorted(r[col] for r in df.collect())


def test_dirty_lines(spark, tables_dir):
    # deliberately broken log lines, made up for this test
    lines = ["{bad", "", "[1]", '{"ts":1}', "   ", "null", '{"common":{"mid":"m"},"ts":"5"}',
             '{"common":{"mid":7},"ts":5}', '{"common":{"mid":"m"},"ts":1.5}',
             '{"common":{"mid":"m"},"ts":5} and more', '{"common":{"mid":"m"},"ts":5},{"common":{"mid":"m"},"ts":5}',
             '{"common":{"mid":"m"},"ts":5}{}', "{'common':{'mid':'m'},'ts':5}", log_line("m", at(1), page_id="home")]
    write_logs(spark, tables_dir, lines)
    assert _ids(logs.dirty_logs(spark, tables_dir)) == list(range(1, 14))
    assert _ids(logs.clean_logs(spark, tables_dir)) == [14]


def test_split_start_page_display(spark, tables_dir):
    disp = [{"display_type": "promotion", "item": "1", "item_type": "sku_id", "order": 1, "pos_id": 2}]
    two = disp + [{"display_type": "query", "item": "x", "item_type": "activity_id", "order": 2, "pos_id": 1}]
    lines = [log_line("a", at(1), start={}, displays=disp),
             log_line("a", at(2), page_id="home", displays=two),
             log_line("a", at(3), start="")]
    write_logs(spark, tables_dir, lines)
    assert _ids(logs.start_logs(spark, tables_dir)) == [1]
    assert _ids(logs.clean_logs(spark, tables_dir)) == [2, 3]
    d = logs.display_logs(spark, tables_dir).orderBy("pos").collect()
    assert [(r.line_id, r.pos, r.item, r.page_id, r.mid) for r in d] == [
        (2, 1, "1", "home", "a"), (2, 2, "x", "home", "a")]
    total = sum(df.count() for df in (logs.start_logs(spark, tables_dir),
                                      logs.clean_logs(spark, tables_dir),
                                      logs.dirty_logs(spark, tables_dir)))
    assert total == len(lines)


def test_repair_new_flag(spark, tables_dir):
    lines = [log_line("a", at(1), page_id="home", is_new="1"),
             log_line("b", at(1), page_id="home", is_new="0"),
             log_line("a", at(2), page_id="home", is_new="1"),
             log_line("b", at(2), page_id="home", is_new="1"),
             log_line("a", at(3), page_id="home", is_new="0"),
             log_line("b", at(3), page_id="home", is_new="1")]
    write_logs(spark, tables_dir, lines)
    got = {r.line_id: r.is_new for r in logs.repair_new_flag(spark, tables_dir).collect()}
    assert [got[i] for i in (1, 3, 5)] == ["1", "0", "0"]
    assert [got[i] for i in (2, 4, 6)] == ["0", "1", "0"]


def test_daily_visits_first_entry_per_day(spark, tables_dir):
    lines = [log_line("m", at(1), page_id="good_list", last_page_id="home"),
             log_line("m", at(86399), page_id="home"),
             log_line("m", at(2), page_id="home"),
             log_line("m", at(86400), page_id="home", last_page_id=""),
             log_line("M", at(5), page_id="home")]
    write_logs(spark, tables_dir, lines)
    rows = sorted((r.mid, r.ts) for r in logs.daily_visits(spark, tables_dir).collect())
    assert rows == [("M", at(5)), ("m", at(2)), ("m", at(86400))]


def _bounced(spark, tables_dir, pages):
    write_logs(spark, tables_dir, [log_line("m", at(t), page_id="p", last_page_id=last)
                                   for t, last in pages])
    return {r.ts: r.reason for r in logs.bounces(spark, tables_dir).collect()}


def test_bounce_without_next_page(spark, tables_dir):
    assert _bounced(spark, tables_dir, [(0, None)]) == {at(0): "timeout"}


def test_no_bounce_just_inside_timeout(spark, tables_dir):
    assert _bounced(spark, tables_dir, [(0, None), (9.999, "p")]) == {}


def test_bounce_at_exact_timeout(spark, tables_dir):
    assert _bounced(spark, tables_dir, [(0, None), (10, "p")]) == {at(0): "timeout"}


def test_bounce_followed_by_entry(spark, tables_dir):
    assert _bounced(spark, tables_dir, [(0, None), (3, None), (4, "p")]) == {at(0): "next_entry"}


def test_bounces_across_hour_buckets(spark, tables_dir):
    # the next page lies in a later hour bucket of the device's sequence
    got = _bounced(spark, tables_dir, [(3599.995, None), (3600.001, "p"), (7300, None), (7309, None)])
    assert got == {at(7300): "next_entry", at(7309): "timeout"}


def test_search_keywords_and_stats(spark, tables_dir):
    lines = [log_line("m", at(1), page_id="good_list", last_page_id="search", item="Red red ring",
                      item_type="keyword"),
             log_line("m", at(2), page_id="good_list", last_page_id="search", item="小米手机壳",
                      item_type="keyword"),
             log_line("m", at(3), page_id="good_list", last_page_id="search", item="红色 ＡＢ!!",
                      item_type="keyword"),
             log_line("m", at(4), page_id="good_list", last_page_id="search", item="--",
                      item_type="keyword")]
    write_logs(spark, tables_dir, lines)
    write_words(spark, tables_dir, ["小米", "手机", "手机壳", "手机"])
    got = {(r.line_id, r.word): r.ct for r in logs.search_keywords(spark, tables_dir).collect()}
    assert got == {(1, "red"): 2, (1, "ring"): 1, (2, "小米"): 1, (2, "手机"): 1, (2, "手机壳"): 1,
                   (3, "红色"): 1, (3, "ａｂ"): 1}
    ks = {(r.keyword, r.ct) for r in stats.keyword_stats(spark, tables_dir).collect()}
    assert ("red", 2) in ks and ("ring", 1) in ks


def test_token_count_and_transitions(spark, tables_dir):
    lines = [log_line("m", at(1), page_id="trade", last_page_id="cart", item="1,2,,1", item_type="sku_ids",
                      during_time=5),
             log_line("m", at(2), page_id="home", during_time=None)]
    write_logs(spark, tables_dir, lines)
    assert {(r.token, r.ct) for r in logs.token_count(spark, tables_dir).collect()} == {("1", 2), ("2", 1)}
    tr = {(r.from_page, r.to_page): (r.views, r.dur_sum)
          for r in reports.page_transitions(spark, tables_dir).collect()}
    assert tr == {("cart", "trade"): (1, 5), (None, "home"): (1, 0)}


def test_late_rows_in_arrival_order(spark, tables_dir):
    # arrivals (in order) at event times 1, 18, 18, 2, 11 and 99 seconds
    times = [1, 18, 18, 2, 11, 99]
    write_logs(spark, tables_dir, [log_line("m", at(t), page_id="p") for t in times])
    late = {r.line_id: (r.watermark, r.window_end) for r in logs.late_log_rows(spark, tables_dir, delay_ms=1000).collect()}
    assert set(late) == {4}
    assert late[4] == (at(17), at(10))


def test_visitor_stats_laws(spark, tables_dir):
    lines = [log_line("a", at(0), page_id="home", during_time=100, is_new="1"),
             log_line("a", at(3), page_id="good_detail", last_page_id="home", during_time=50),
             log_line("a", at(12), page_id="home"),
             log_line("b", at(5), page_id="home", during_time=7)]
    write_logs(spark, tables_dir, lines)
    rows = stats.visitor_stats(spark, tables_dir).collect()
    for r in rows:
        assert r.uv_ct <= r.sv_ct <= r.pv_ct and r.uj_ct <= r.sv_ct
    total = {k: sum(getattr(r, k) for r in rows) for k in ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")}
    assert total == {"uv_ct": 2, "pv_ct": 4, "sv_ct": 3, "uj_ct": 2, "dur_sum": 157}
    first = [r for r in rows if r.stt == "2026-03-02 00:00:00" and r.is_new == "1"][0]
    assert (first.edt, first.pv_ct, first.ts) == ("2026-03-02 00:00:10", 1, at(0))


def test_a_busy_device_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from shoplake.operators import logs as log_ops
    rows = spark.range(20_000).select(F.col("id").alias("line_id"), F.lit("m").alias("mid"), F.col("id").alias("ts"),
                                      F.lit("1").alias("is_new_raw"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repaired = log_ops.repair_new_flag(rows)
        sizes = [r["count"] for r in repaired.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) > 1 and max(sizes) < 0.5 * sum(sizes)
        assert repaired.where("is_new = '1'").count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_times_and_repeated_keys_stop_nothing(spark, tables_dir):
    write_logs(spark, tables_dir, [log_line("m", 9_000_000_000_000_000_000, page_id="home"), log_line("m", (1 << 63) - 1, page_id="home"),
                                   log_line("m", -(1 << 63), page_id="home"), log_line("m", at(1), page_id="home"),
                                   log_line("m", at(2), start={"a": 1}).replace('"a": 1', '"a": 1, "a": 2'),
                                   log_line("m", at(3), start="text")])
    visits = logs.daily_visits(spark, tables_dir).collect()
    assert sorted((str(r.visit_date), r.line_id) for r in visits) == [("2026-03-02", 4), ("None", 3)]
    assert {r.day: r.devices for r in reports.approx_daily_uv(spark, tables_dir).collect()}.keys() == {visits[0].visit_date, visits[1].visit_date}
    assert _ids(logs.bounces(spark, tables_dir)) == [1, 2, 3, 4]
    assert sum(r.pv_ct for r in stats.visitor_stats(spark, tables_dir).collect()) == 4
    starts = {r.line_id: r.start for r in logs.start_logs(spark, tables_dir).collect()}
    assert starts.keys() == {5, 6} and starts[6] == '"text"' and starts[5].startswith('{"a":1')
    logs.late_log_rows(spark, tables_dir).collect()


def test_plain_page_jobs_read_the_logs_once(spark, tables_dir):
    write_logs(spark, tables_dir, [log_line("m", at(1), page_id="home")])
    for job in (logs.entry_pages, logs.search_terms, logs.display_logs):
        plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and "Join" not in plan
