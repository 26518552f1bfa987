"""Join strategies with a checked broadcast and salting for hot keys.

A lookup side is broadcast only after a pass over it proves it holds at most
``max_broadcast_rows`` rows and about 256 MB; each partition sends two sums.  Otherwise the join shuffles on the key.  A few keys of the fact side may
carry a large share of all rows (the stores' guest account holds a tenth of
all sales), so keys whose share of the fact rows reaches ``hot_share`` are
salted: their fact rows are spread over ``salt_buckets`` sub-keys by a hash of
the row, and the matching lookup rows are copied once per sub-key.  Rows without
a key match nothing and are spread in the same way.  Rows that are equal in all
columns share a sub-key, so count them before joining where only a key is left.  The number
of hot keys is at most ``1 / hot_share``, so the list of hot keys that passes
through Spark's driver is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import checkpointed

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
HOT_SHARE = 0.01
SALT_BUCKETS = 64


def _row_bytes(df: DataFrame):
    """An upper estimate of a row's size: 8 bytes per fixed-width value plus
    the UTF-8 length of every string."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 8)
        else:
            parts.append(F.lit(8))
    return sum(parts[1:], parts[0]) if parts else F.lit(0)


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` provably has at most ``max_rows`` rows and about
    ``max_bytes`` bytes.  Every partition counts its own rows."""
    if max_rows <= 0:
        return False
    row = df.agg(F.count(F.lit(1)).alias("n"),
                                     F.sum(_row_bytes(df)).alias("b")).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def hot_keys(fact: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Non-NULL keys holding at least ``share`` of the fact rows, from one pass
    over them."""
    counts = checkpointed(fact.groupBy(key).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r[key] for r in counts.where(F.col(key).isNotNull() & (F.col("count") >= share * total)).collect()]


def hot_keys_of(fact: DataFrame, keys: list[str], share: float = HOT_SHARE) -> dict[str, list]:
    """``hot_keys`` of several integer columns, from one pass over the fact rows."""
    named = F.explode(F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("bigint").alias("value")) for k in keys]))
    counts = checkpointed(fact.select(named.alias("k")).groupBy("k.key", "k.value").count())
    total = (counts.agg(F.sum("count")).first()[0] or 0) / len(keys)
    found = counts.where(F.col("value").isNotNull() & (F.col("count") >= share * total)).collect()
    return {k: [r["value"] for r in found if r["key"] == k] for k in keys}


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None,
                how: str = "inner", max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                hot_share: float = HOT_SHARE, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Equi-join ``fact`` to a lookup ``dim`` on one key, keeping fact columns
    first.  ``how`` is ``inner`` or ``left``.  The dim key column is dropped."""
    return lookup_joins(fact, [(dim, fact_key, dim_key or fact_key)], how, max_broadcast_rows, hot_share, salt_buckets)


def lookup_joins(fact: DataFrame, dims: list[tuple[DataFrame, str, str]], how: str = "inner",
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS, hot_share: float = HOT_SHARE,
                 salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """``lookup_join`` with several lookups, each as (dim, fact key, dim key).  The hot keys
    for those too large to broadcast are found together, before any join."""
    dims = [(dim.withColumnRenamed(dim_key, key) if dim_key != key else dim, key) for dim, key, dim_key in dims]
    small = [fits_broadcast(dim, max_broadcast_rows) for dim, _ in dims]
    large = [key for (_, key), fits in zip(dims, small) if not fits]
    hot = hot_keys_of(fact, large, hot_share) if len(large) > 1 else {k: hot_keys(fact, k, hot_share) for k in large}
    for (dim, key), fits in zip(dims, small):
        if fits:
            fact = fact.join(F.broadcast(dim), on=key, how=how)
        else:
            fact = salted_join(fact, dim, key, hot[key], how, salt_buckets)
    return fact


def salted_join(fact: DataFrame, dim: DataFrame, key: str, hot: list, how: str = "inner",
                salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join with the given hot keys spread over ``salt_buckets`` sub-keys.

    The salt of a fact row is a hash of all its columns, so a recomputed task
    assigns every row the same salt again."""
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot | F.col(key).isNull(), F.pmod(row_hash, F.lit(salt_buckets))).otherwise(F.lit(0)))
    salted_dim = dim.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                           .otherwise(F.array(F.lit(0)))))
    joined = salted_fact.join(salted_dim, on=[key, "_salt"], how=how)
    cols = fact.columns + [c for c in dim.columns if c != key]
    return joined.select(*cols)
