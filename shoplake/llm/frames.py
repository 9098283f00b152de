"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add; names are
    compared as Spark does, without regard to case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def packed(df: DataFrame, name: str, *needed: str) -> DataFrame:
    """The columns ``needed`` and all of ``df`` as the struct ``name``, so that
    working columns can't clash with any of its columns."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name), *needed)


def row_hash(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of the whole row: equal rows agree, whatever task reads
    them, and another seed gives an unrelated order."""
    parts = [F.col(f"`{f.name}`") for f in df.schema.fields
             if "map<" not in f.dataType.simpleString()
             and "variant" not in f.dataType.simpleString()]
    return F.xxhash64(F.lit(seed), *parts)


def unit(hashed: Column) -> Column:
    """A 64-bit hash as a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
