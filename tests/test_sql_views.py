"""The keyword splitter and typed topics in SQL."""

from pyspark.sql import functions as F

from shoplake.plans import logs, sql_views
from tests.builders import at, log_line, write_logs, write_words


def test_sql_splits_phrases_like_the_keyword_job(spark, tables_dir):
    phrases = ["Red red ring", "小米手机壳", "红色 ＡＢ!!", "x1手机y", "--", "ñandú 42"]
    write_logs(spark, tables_dir, [log_line("m", at(i), page_id="good_list", last_page_id="search", item=p,
                                            item_type="keyword") for i, p in enumerate(phrases)])
    write_words(spark, tables_dir, ["小米", "手机", "手机壳", "手机"])
    lines = spark.read.parquet(f"{tables_dir}/log_lines.parquet")
    sql_views.topic_view(lines.select(F.col("line").alias("value")), "page_log",
                         "ts: bigint, page: struct<item: string, last_page_id: string>", "timestamp_millis(ts)")
    sql_views.register_split_words(spark, spark.read.parquet(f"{tables_dir}/word_dict.parquet"))
    found = spark.sql("""SELECT unix_millis(event_time) AS ts, word, count(*) AS ct
                         FROM page_log, LATERAL split_words(page.item) WHERE page.last_page_id = 'search'
                         GROUP BY ALL""")
    expected = {(at(r["line_id"] - 1), r["word"], r["ct"]) for r in logs.search_keywords(spark, tables_dir).collect()}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) == 12
