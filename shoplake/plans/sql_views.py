"""The warehouse's inputs and keyword splitter for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import config
from shoplake.operators import keywords as kw


def topic_view(messages: DataFrame, name: str, schema: str, event_time: str) -> DataFrame:
    """Declare JSON messages (column ``value``) as the SQL view ``name``.

    ``schema`` types the fields, and ``event_time`` is a SQL expression over
    them that gives each row's ``event_time``.  Also works on streams, where
    the event time can carry a watermark.
    """
    typed = messages.select(F.inline(F.array(F.from_json("value", f"struct<{schema}>"))))
    view = typed.withColumn("event_time", F.expr(event_time))
    view.createOrReplaceTempView(name)
    return view


def register_split_words(spark: SparkSession, dictionary: DataFrame, name: str = "split_words") -> None:
    """Offer the keyword splitter as a SQL table function: ``SELECT * FROM
    topic, LATERAL split_words(phrase)`` gives one row per ``word``.

    The function is a query itself: runs of letters or digits in lower case,
    and each part of a Han run that the dictionary (column ``word``) holds, or
    the whole run if there is none.  Spark joins the phrases with the
    dictionary, which may have any size.
    """
    config.prepare(spark)
    words = kw.dictionary_words(dictionary)
    words.createOrReplaceTempView(f"{name}_words")
    sizes = words.agg(F.min("__len").alias("least"), F.max("__len").alias("most")).first()
    least, most = sizes["least"] or 1, sizes["most"] or 0
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS TABLE(word STRING) RETURN
        SELECT explode(if(size(known) = 0, array(run), known)) FROM (
          SELECT run, collect_list(words.word) AS known FROM (
            SELECT place, run, explode(if(han, {_parts(least, most)}, array(lower(run)))) AS part FROM (
              SELECT place, if(run RLIKE r'{kw.HAN_RUN}', run, lower(run)) AS run, run RLIKE r'{kw.HAN_RUN}' AS han
              FROM (SELECT posexplode(regexp_extract_all(text, r'{kw.RUN_PATTERN}', 1)) AS (place, run)))
          ) LEFT JOIN {name}_words AS words ON words.word = part GROUP BY place, run)""")


def _parts(least: int, most: int) -> str:
    """SQL for all parts of ``run`` that are as long as a dictionary word; the
    run itself if it is too short for any."""
    starts = f"sequence(1, greatest(length(run) - {least} + 1, 1))"
    return (f"flatten(transform({starts}, i -> transform(sequence({least}, greatest(least({most}, length(run) - i + 1), {least})), "
            f"n -> substring(run, i, n))))")
