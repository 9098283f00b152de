"""Rule-driven routing of business changes to fact topics and dimension
tables.

The rule table is itself a change log (``route_rules``).  Its current state
is one row per (source table, operation type); it is a small configuration
table bounded by the number of source tables times three operations, so
Spark broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.maps import keep_listed_keys

RULE_COLUMNS = ["source_table", "operate_type", "sink_type", "sink_table", "sink_columns",
                "sink_pk", "sink_extend", "rule_seq"]

FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"


def current_rules(rule_changes: DataFrame) -> DataFrame:
    """Rules in force: per (source_table, operate_type) the change with the
    highest rule_seq, unless that change is a delete."""
    payload = ["op", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend",
               "rule_seq"]
    latest = (rule_changes.groupBy("source_table", "operate_type")
              .agg(F.max_by(F.struct(*payload), "rule_seq").alias("__r")))
    return (latest.where(F.col("__r.op") != "d")
            .select("source_table", "operate_type",
                    *[F.col("__r").getField(c).alias(c) for c in payload if c != "op"]))


def dimension_schemas(rule_changes: DataFrame) -> DataFrame:
    """Dimension tables as first defined: for each sink_table the earliest
    non-delete rule row with sink type 'hbase'.  Later rule changes never
    alter a table and deleting a rule does not drop it."""
    dims = rule_changes.where((F.col("op") != "d") & (F.col("sink_type") == DIMENSION_SINK))
    first = (dims.groupBy("sink_table")
             .agg(F.min_by(F.struct("sink_columns", "sink_pk", "sink_extend"), "rule_seq")
                  .alias("__r")))
    return first.select(
        F.col("sink_table").alias("dim_table"),
        F.split(F.col("__r.sink_columns"), ",", -1).alias("columns"),
        F.coalesce(F.col("__r.sink_pk"), F.lit("id")).alias("pk"),
        F.coalesce(F.col("__r.sink_extend"), F.lit("")).alias("extend"))


def attach_rules(envelopes: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop deletes and attach the one rule matching (table_name, type),
    exactly; ``data`` is the after image cut to the rule's columns."""
    changes = envelopes.where(~F.col("type").eqNullSafe("delete"))
    r = rules.select(
        F.col("source_table").alias("__st"), F.col("operate_type").alias("__ot"),
        "sink_type", "sink_table", "sink_columns")
    routed = changes.join(r, (F.col("table_name") == F.col("__st"))
                          & (F.col("type") == F.col("__ot")), "left")
    return (routed.withColumn("data", keep_listed_keys("after", "sink_columns"))
            .drop("__st", "__ot"))


def fact_changes(routed: DataFrame) -> DataFrame:
    return (routed.where(F.col("sink_type") == FACT_SINK)
            .select("change_id", "sink_table", "type", "data"))


def dimension_changes(routed: DataFrame) -> DataFrame:
    return (routed.where(F.col("sink_type") == DIMENSION_SINK)
            .select("change_id", F.col("sink_table").alias("dim_table"), "type", "data"))


def unrouted_changes(routed: DataFrame) -> DataFrame:
    """Changes no rule sends anywhere: no rule at all, or a sink type that
    is neither a fact topic nor a dimension table."""
    known = F.col("sink_type").isin(FACT_SINK, DIMENSION_SINK)
    unrouted = routed.where(F.col("sink_type").isNull() | ~known)
    reason = F.when(F.col("sink_type").isNull(), "no_rule").otherwise("unsupported_sink")
    return unrouted.select("change_id", "table_name", "type", reason.alias("reason"),
                           "sink_type")
