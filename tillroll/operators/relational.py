"""Reusable relational operators used by the models.

Joins here go through ``lookup_join``, so every lookup side is broadcast only
after a bounded size check and hot fact keys are salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join, lookup_joins


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop a row when any of its columns is NULL."""
    for c in df.columns:  # separate conditions reach the Parquet scan
        df = df.where(F.col(c).isNotNull())
    return df


def join_snowflake(entity: DataFrame, lookups: list[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join a chain of lookups, each on its key: rows without a match
    at any level are dropped."""
    out = entity
    for lookup, key in lookups:
        out = lookup_join(out, lookup, key, how="inner")
    return out


def join_star(fact: DataFrame, dims: list[tuple[DataFrame, str, str]], how: str = "inner",
              **join_opts) -> DataFrame:
    """Join a fact table to several dimensions, each as (dim, fact key, dim key)."""
    return lookup_joins(fact, dims, how, **join_opts)


def join_role_playing(df: DataFrame, dim: DataFrame, key: str, value: str,
                      slots: dict[str, str], **join_opts) -> DataFrame:
    """Left-join one dimension once per slot: ``slots`` maps each id column
    of ``df`` to the name its looked-up ``value`` gets."""
    out = df
    for id_col, name in slots.items():
        role = dim.select(F.col(key).alias(id_col), F.col(value).alias(name))
        out = lookup_join(out, role, id_col, how="left", **join_opts)
    return out


def agg_repeat_flag(col: str, name: str) -> Column:
    """True when a group holds more than one distinct non-NULL value."""
    return (F.count_distinct(col) > 1).alias(name)


def agg_global_max(df: DataFrame, col: str):
    """The largest value of ``col``, as one scalar."""
    return df.agg(F.max(col)).first()[0]


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()
