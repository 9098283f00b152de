"""Behaviour log cleaning: validity, start/page/display split, the repaired
new-visitor flag, entry pages and search phrases.

A line is a valid log when it parses as a JSON object whose ``common.mid`` is
a JSON string and whose ``ts`` is a JSON integer (epoch milliseconds).  Each
line is decoded once with the declared schema ``LOG_SCHEMA``; the fields
whose JSON type decides validity (``common.mid``, ``ts``) are declared as
variants so that their JSON types can be checked.  The free-form ``start``
object is kept as text, whatever it holds.  The decode sits in a generator, so filters on its output are not
pushed below it and never decode a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.exact_json import one_object
from shoplake.operators.sequence import first_by

DISPLAY_STRUCT = ("struct<display_type:string,item:string,item_type:string,"
                  "order:bigint,pos_id:bigint>")

# Declared schema of a log object.
LOG_SCHEMA = (
    "struct<common: struct<mid: variant, uid: string, vc: string, ch: string, ar: string, "
    "is_new: string>, ts: variant, start: string, page: struct<page_id: string, "
    "last_page_id: string, item: string, item_type: string, during_time: bigint>, "
    f"displays: array<{DISPLAY_STRUCT}>>")

INTEGER_JSON_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

PAGE_COLUMNS = ["line_id", "mid", "uid", "vc", "ch", "ar", "is_new", "page_id", "last_page_id",
                "item", "item_type", "during_time", "ts", "displays"]
START_COLUMNS = ["line_id", "mid", "uid", "vc", "ch", "ar", "is_new", "ts", "start"]


def parse_logs(lines: DataFrame) -> DataFrame:
    """Parse raw lines (``line_id, line`` and any other columns, which are
    kept) into typed log fields plus ``valid`` and ``is_start`` flags.

    Invalid lines keep their raw columns; their typed fields are null.
    """
    passthrough = [c for c in lines.columns if c != "line"]
    decoded = lines.select(
        *passthrough, "line", F.inline(F.array(F.struct(one_object("line", LOG_SCHEMA).alias("__j")))))
    mid_type = F.expr("schema_of_variant(__j.common.mid)")
    ts_type = F.expr("schema_of_variant(__j.ts)")
    valid = F.coalesce((mid_type == "STRING") & ts_type.isin(list(INTEGER_JSON_TYPES)),
                       F.lit(False))
    start = F.col("__j.start")
    is_start = F.coalesce(start != "", F.lit(False))
    # objects come as their JSON text, but a text without its quotes
    is_json = start.rlike(r"^[\[{]") | F.call_function("try_parse_json", start).isNotNull()
    start = F.when(is_json, start).otherwise(F.to_json(start.cast("variant")))
    common = ["uid", "vc", "ch", "ar"]
    page = ["page_id", "last_page_id", "item", "item_type", "during_time"]
    return decoded.select(
        *passthrough, "line", valid.alias("valid"), (valid & is_start).alias("is_start"),
        F.expr("variant_get(__j.common.mid, '$', 'string')").alias("mid"),
        *[F.col("__j.common").getField(c).alias(c) for c in common],
        F.col("__j.common.is_new").alias("is_new_raw"),
        F.expr("try_variant_get(__j.ts, '$', 'bigint')").alias("ts"),
        *[F.col("__j.page").getField(c).alias(c) for c in page],
        F.when(is_start, start).alias("start"),
        F.col("__j.displays").alias("displays"))


def dirty_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select("line_id", "line")


def valid_logs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("valid")).drop("line", "valid")


def repair_new_flag(logs: DataFrame, order: tuple[str, ...] = ("ts", "line_id")) -> DataFrame:
    """Per device, the first log (in ``order``) whose raw flag is '1' keeps
    it; later '1's become '0'.  Other values pass unchanged.

    The first flagged log per device is a grouped minimum, partially
    aggregated before the shuffle.
    """
    firsts = first_by(logs.where(F.col("is_new_raw") == "1"), ["mid"], list(order), [])
    return keep_flags(logs, firsts.select("line_id"))


def keep_flags(logs: DataFrame, kept: DataFrame) -> DataFrame:
    """Add ``is_new``: the raw flag, where a '1' stays only on the lines of
    ``kept``.  The join goes by ``line_id``, which is unique, so a device that
    sends very many lines is spread over all tasks."""
    kept = kept.select(F.col("line_id").alias("__kept"))
    marked = logs.join(kept, F.col("line_id") == F.col("__kept"), "left")
    repaired = F.when((F.col("is_new_raw") == "1") & F.col("__kept").isNull(), F.lit("0")).otherwise(F.col("is_new_raw"))
    return marked.withColumn("is_new", repaired).drop("__kept")


def start_logs(repaired: DataFrame) -> DataFrame:
    return repaired.where(F.col("is_start")).select(*START_COLUMNS)


def page_logs(repaired: DataFrame) -> DataFrame:
    return repaired.where(~F.col("is_start"))


def display_logs(pages: DataFrame) -> DataFrame:
    """One row per element of a page's displays, with its 1-based ``pos``
    and the page's ``page_id``, ``mid`` and ``ts``."""
    exploded = pages.where(F.col("displays").isNotNull()).select(
        "line_id", "page_id", "mid", "ts", F.posexplode("displays").alias("__p", "__d"))
    return exploded.select(
        "line_id", (F.col("__p") + 1).cast("int").alias("pos"), "page_id", "mid", "ts",
        *[F.col("__d").getField(c).alias(c)
          for c in ["display_type", "item", "item_type", "order", "pos_id"]])


def is_entry() -> F.Column:
    """A page with no previous page: ``last_page_id`` absent, null or ''."""
    return F.coalesce(F.col("last_page_id"), F.lit("")) == ""


def entry_pages(pages: DataFrame) -> DataFrame:
    return pages.where(is_entry())


def search_terms(pages: DataFrame) -> DataFrame:
    """Phrases typed on the search page: pages reached from 'search' with an
    item (its type is not checked)."""
    return (pages.where((F.col("last_page_id") == "search") & F.col("item").isNotNull())
            .select("line_id", "mid", "ts", F.col("item").alias("full_word")))


def sku_item() -> F.Column:
    """The page or display item as a SKU id; null when not an integer."""
    return F.col("item").try_cast("bigint")
