"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the number of words its source has sent up to its end, divided by the
source's weight.  Taking documents in the order of these times until the budget
is spent gives each source its share, and a source that runs out leaves the
rest to the others.  A source may be read several times over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.running import running_total
from fleetlake.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"
# Virtual time up to the last finish that can matter is cut into this many slices.
TIME_SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, passes: int = MAX_PASSES) -> DataFrame:
    """Each source's weight and target, from one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn.  They share
    the sum of all sizes by weight; no target exceeds ``passes`` times its source,
    and what is left over goes to the others by weight.  ``level`` is the virtual
    time at which the budget is spent.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    filled = Window.orderBy("full_at", "rank")
    whole = Window.partitionBy()
    up_to, after = (filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing))
    choices = F.array(*[F.lit(w) for w in weights])
    ranked = sizes.withColumn("rank", F.row_number().over(ordered) - 1)
    ranked = ranked.withColumn("weight", F.get(choices, F.col("rank") % len(weights)).cast("double"))
    ranked = ranked.withColumn("full_at", passes * F.col("source_size") / F.col("weight"))
    # The level if all sources before this one, in the order in which they run out, are exhausted.
    used = F.coalesce(F.sum(passes * F.col("source_size")).over(up_to), F.lit(0))
    level = (F.sum("source_size").over(whole) - used) / F.sum("weight").over(after)
    ranked = ranked.withColumn("level_here", level)
    level = F.min(F.when(F.col("level_here") <= F.col("full_at"), F.struct("full_at", "rank", "level_here"))).over(whole)
    ranked = ranked.withColumn("level", F.coalesce(level["level_here"], F.lit(0.0)))
    target = F.least(F.col("full_at"), F.col("level")) * F.col("weight")
    return ranked.select("source", "rank", "source_size", "weight", "level", target.alias("target"))


def mix_documents(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    passes: int = MAX_PASSES,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, ``size`` in words, ``source_size``, ``target``, ``times``
    (0 to ``passes``) and ``taken`` (``times * size``).  The order within a source
    follows a seeded hash of the key, so reruns agree.  Documents that end at the
    very time at which the budget is spent are all taken.  Texts without words
    count as taken zero times.
    """
    checkpoint_root(docs.sparkSession)
    slim = docs.select(F.col(key), F.col(source).alias("source"), word_count(F.col(text)).alias("size")).checkpoint()
    sources = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, passes)
    sources = sources.checkpoint()
    known = slim.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    known = known.select(f"d.{key}", "d.size", "s.rank", "s.source_size", "s.weight", "s.level", "s.target")
    queued = running_total(known, "rank", F.xxhash64(F.col(key), F.lit(seed)), key, F.col("size"), "sent").checkpoint()

    finish = lambda n: (n * F.col("source_size") + F.col("sent")) / F.col("weight")
    sends = queued.filter("size > 0").select(
        "size", "level", F.explode(F.array(*[finish(n) for n in range(passes)])).alias("finish")
    )
    cut = _spent_at(sends, sources.agg(F.sum("source_size")).first()[0] or 0)
    times = sum(F.when(finish(n) <= F.lit(cut), 1).otherwise(0) for n in range(passes))
    times = F.when(F.col("size") > 0, times).otherwise(0)
    return queued.withColumn("times", times).select(
        key, "size", "source_size", "target", "times", (F.col("times") * F.col("size")).cast("long").alias("taken")
    )


def _spent_at(sends: DataFrame, budget: int) -> float:
    """The finish time of the send that spends the budget of words.

    The sends are laid out by time range.  Sums per range tell in which one the
    budget ends, and only that range is sorted.
    """
    place = F.least(F.floor(F.col("finish") / F.col("level") * (TIME_SLICES // 2)), F.lit(TIME_SLICES)).cast("int")
    sends = sends.withColumn("slice", place)
    sums = sends.groupBy("slice").agg(F.sum("size").alias("size")).orderBy("slice").collect()
    before = 0
    for row in sums:
        if before + row["size"] >= budget:
            ordered = Window.partitionBy("slice").orderBy("finish")
            inside = sends.filter(F.col("slice") == row["slice"]).groupBy("slice", "finish").agg(F.sum("size").alias("size"))
            ends = inside.withColumn("total", F.sum("size").over(ordered) + F.lit(before))
            return ends.filter(F.col("total") >= budget).agg(F.min("finish")).first()[0]
        before += row["size"]
    return 0.0
