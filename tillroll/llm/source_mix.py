"""Mixing document sources to target weights by Pareto order sampling.

The size of the mix is the size of all documents in words.  Source weights give
each source a target, but no document is taken more than ``max_copies`` times,
so a target stops at that multiple of its source's size and the excess is shared
among the others by weight.

A source whose target is 2.3 times its size takes two whole copies of every
document for certain and samples the other 0.3.  For the sample every document
draws a fixed uniform number u and is ranked by its random odds u / (1 - u)
divided by its inclusion odds p / (1 - p).  The source takes documents in this
order up to its target, then up to three of the remaining ones, each the best fit
for what is left.

Only built-in functions are used.  A source's cut in the order is found from a
histogram of the ranks, then from finer ones inside the bin that holds it, so no
task ever sorts a source's documents.  The decision for a document depends on nothing but its
own row and its source's cut.  The cuts, one row per source, are broadcast once a
count proves them small, so texts are not shuffled.  With millions of sources they
are joined by source instead, and adaptive execution splits large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.names import free_name
from tillroll.operators.joins import fits_broadcast
from tillroll.session import checkpointed

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
#: Bins of a histogram of ranks (a power of two), and how many follow each other.
BINS = 256
LEVELS = 3
FILLS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources take ``weights`` in turn, in code point order, NULL last.  With the
    sources sorted by how soon they reach their limit, the common level of words
    per unit of weight follows from running sums: sources whose limit lies below
    the level stop there.  The windows run over one row per source."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sizes.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)),
                                                   (turn % len(weights) + 1).cast("int")).cast("double"))
               .withColumn("_limit", F.col("source_size") * float(max_copies)))
    rising = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = rising.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(below), F.lit(0.0)))
             / (F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(below), F.lit(0.0))))
    # The first source that stays under its limit sets the level for all after it.
    leveled = weighed.withColumn("_level", level)
    free = F.min(F.when(F.col("_level") * F.col("_w") <= F.col("_limit"),
                        F.struct(F.col("_limit") / F.col("_w"), "_level"))).over(whole)
    return (leveled.withColumn("_level", free["_level"])
            .withColumn("target", F.least(F.col("_limit"), F.coalesce(F.col("_level") * F.col("_w"), "_limit")))
            .select("source", "source_size", "target"))


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds, mapped from (0, infinity) to (0, 1)."""
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "_bytes"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (u / (1 - u)) / (F.col("_p") / (1 - F.col("_p")))
    return F.when(F.col("_p") > 0, odds / (1 + odds)).otherwise(F.lit(1.0))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
          seed: int = 20) -> DataFrame:
    """All rows and columns of ``docs`` (with ``doc_id``, ``text``, ``source``) and, last, a
    struct column ``mix`` (``_mix`` if ``docs`` has a ``mix``, and so on) of ``size`` (words), ``source_size``, ``target`` and
    ``copies`` (0 to ``max_copies``).

    Reruns give the same copies.  Rows equal in doc_id, source and bytes of text are
    taken or left together.  Documents without words (also NULL texts) have size 0 and
    follow their source's order.  NULL is a source like any other."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    length = F.octet_length("text").alias("_bytes")
    rows = checkpointed(docs.select("doc_id", "source", length, size.alias("_size")))
    sizes = rows.groupBy("source").agg(F.sum("_size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = checkpointed(source_targets(sizes, weights, max_copies)
                           .withColumn("_whole", F.floor(ratio + 1e-12).cast("long"))
                           .withColumn("_p", F.greatest(F.lit(0.0), ratio - F.col("_whole")))
                           .withColumn("_rest", F.col("_p") * F.col("source_size")))
    # Every table joined below has one row per source at most, like this one.
    small = fits_broadcast(targets)

    def by_source(left: DataFrame, right: DataFrame) -> DataFrame:
        """Left join on the source, where NULL equals NULL."""
        named = right.withColumnRenamed("source", "_source")
        return left.join(F.broadcast(named) if small else named,
                         F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    def bin_of(level: int) -> Column:
        return F.least(F.floor(F.col("_rank") * float(BINS ** level)), F.lit(BINS ** level - 1))

    ranked = (by_source(rows, targets).withColumn("_rank", _rank(seed)).where(F.col("_p") > 0)
              .select("source", "_rank", "_size"))
    zero = F.lit(0).cast("long")
    reach = targets.select("source", "_rest", zero.alias("_bin"), zero.alias("_before"))
    up_to = Window.partitionBy("source").orderBy("_fine").rowsBetween(Window.unboundedPreceding, 0)
    for level in range(1, LEVELS + 1):
        fine = (by_source(ranked, reach).withColumn("_fine", bin_of(level))
                .where(F.floor(F.col("_fine") / BINS) == F.col("_bin"))
                .groupBy("source", "_rest", "_before", "_fine").agg(F.sum("_size").alias("_words")))
        reach = (fine.withColumn("_sum", F.col("_before") + F.sum("_words").over(up_to))
                 .where(F.col("_sum") > F.col("_rest")).groupBy("source", "_rest")
                 .agg(F.min(F.struct(F.col("_fine").alias("_bin"), (F.col("_sum") - F.col("_words")).alias("_before")))
                      .alias("_cut"))
                 .select("source", "_rest", "_cut.*"))
    inside = by_source(ranked, reach).where(bin_of(LEVELS) == F.col("_bin"))
    so_far = Window.partitionBy("source").orderBy("_rank")  # a range frame: equal ranks count together
    cut = (inside.withColumn("_sum", F.col("_before") + F.sum("_size").over(so_far))
           .groupBy("source")
           .agg(F.min(F.when(F.col("_sum") > F.col("_rest"), F.col("_rank"))).alias("_cut"),
                F.first("_rest").alias("_r"), F.first("_before").alias("_b"),
                F.max(F.when(F.col("_sum") <= F.col("_rest"), F.col("_sum"))).alias("_in"))
           .select("source", "_cut", (F.col("_r") - F.coalesce("_in", "_b")).alias("_gap")))
    plan = checkpointed(by_source(targets, cut).withColumn("_last", F.array().cast("array<double>")))
    left_out = by_source(ranked, plan.select("source", "_cut"))
    left_out = checkpointed(left_out.where((F.col("_rank") >= F.col("_cut")) & (F.col("_size") > 0))
                            .select("source", "_rank", "_size"))
    for _ in range(FILLS):
        fit = (by_source(left_out, plan.select("source", "_gap", "_last"))
               .where((F.col("_size") < 2 * F.col("_gap")) & ~F.array_contains("_last", F.col("_rank")))
               .groupBy("source")
               .agg(F.min(F.struct(F.abs(F.col("_size") - F.col("_gap")), "_rank", "_size")).alias("_fit")))
        plan = checkpointed(by_source(plan, fit)
                            .withColumn("_last", F.when(F.col("_fit").isNull(), F.col("_last"))
                                        .otherwise(F.array_append("_last", F.col("_fit._rank"))))
                            .withColumn("_gap", F.col("_gap") - F.coalesce(F.col("_fit._size"), F.lit(0)))
                            .drop("_fit"))

    named = F.struct("source_size", "target", "_whole", "_p", "_cut", "_last").alias("_plan")
    held = by_source(docs.select(F.struct("*").alias("_doc"), "doc_id", "source", length), plan.select("source", named))
    held = held.withColumn("_p", F.col("_plan._p")).withColumn("_rank", _rank(seed))
    sampled = (F.col("_p") > 0) & (F.col("_plan._cut").isNull() | (F.col("_rank") < F.col("_plan._cut"))
                                   | F.array_contains("_plan._last", F.col("_rank")))
    words = F.coalesce(F.regexp_count("_doc.text", F.lit(WORD)), F.lit(0)).cast("long")
    mix = F.struct(words.alias("size"), "_plan.source_size", "_plan.target",
                   (F.col("_plan._whole") + sampled.cast("long")).alias("copies"))
    return held.select(*[F.col("_doc")[c].alias(c) for c in docs.columns], mix.alias(free_name("mix", docs.columns)))


def take_copies(docs: DataFrame) -> DataFrame:
    """The rows that the mix of ``mixed`` takes, each as often as it is taken,
    with the columns of the mixed table."""
    *own, mix = docs.columns
    copies, name = F.col(mix)["copies"], free_name("_copy", docs.columns)
    times = F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    return docs.where(copies > 0).withColumn(name, times).select(*own)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the default mix takes of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source")
    return mixed(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                              (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
