"""Mixing the sources of a collection in chosen proportions.

Every source gets a target number of words from its weight and from the size of
the mix. No source gives more than ``most`` times its words; what it cannot give
is shared among the others by weight. The target over the source's words is its
rate: each document is taken as often as the whole part of the rate says, and once
more with the probability of the fraction. A hash of the document decides
that, so a second run takes the same copies.

A NULL text has no words, and a NULL source is a source of its own. Documents
without words are taken at the rate of their source, and not at all where the source
has no words. Equal rows are decided alike. Other columns are kept and never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.llm.tables import documents, written

WORD = r"[^\x20\x09-\x0D]+"


def words(text: str = "text") -> Column:
    """Number of words of a text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with the words that the mix takes of each source.

    The sources in order, NULL last, have the weights in turn. Sources are filled in the order in
    which they reach their limit: with ``level`` words per unit of weight, those that give less
    than that are used up, and the level follows from what is left for the others.
    """
    all_sources = Window.partitionBy(F.lit(0))
    in_order = all_sources.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    filled = all_sources.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_sources) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = limited.withColumn("level", left / weights_left)
    # The first source that does not use up its limit sets the level of all after it.
    open_level = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    level = F.first(open_level, ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    target = F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _draw(seed: int) -> Column:
    """A number from 0 to below 1 that the row alone decides."""
    return F.pmod(F.xxhash64("doc_id", "source", "text", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return written(docs.select("doc_id", "source", words().alias("size"), _draw(seed).alias("draw")), "mix-sizes")


def _planned(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(_of, _plan)``: the source and its size and target, one row per source."""
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = F.struct("source_size", "target").alias("_plan")
    return written(targets(per_source, weights, share, most).select(F.col("source").alias("_of"), plan), "mix-targets")


def _times(draw: Column) -> Column:
    """How often the mix takes a row of a source with ``_plan``."""
    size, target = F.col("_plan.source_size"), F.col("_plan.target")
    rate = F.when(size > 0, target / size).otherwise(0.0)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def copies(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2, seed: int = 13
) -> DataFrame:
    """Per document how often the mix takes it (``copies``), with its words (``size``),
    those of its source (``source_size``) and those the mix should take of the source (``target``).

    ``share`` is the size of the mix over that of the collection.
    """
    sized = _sized(docs, seed)
    planned = sized.join(_planned(sized, weights, share, most), F.col("source").eqNullSafe(F.col("_of")))
    return planned.select("doc_id", "source", "size", "_plan.source_size", "_plan.target", _times(F.col("draw")).alias("copies"))


def mixed(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2, seed: int = 13
) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as ``copies`` says."""
    plan = _planned(_sized(docs, seed), weights, share, most)
    taken = docs.join(plan, F.col("source").eqNullSafe(F.col("_of"))).withColumn("_times", _times(_draw(seed)))
    repeated = taken.where("_times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return repeated.select(*docs.columns)


def document_mix(spark, location: str) -> DataFrame:
    """Words that a mix of one and a half times the collection takes of each document."""
    return copies(documents(spark, location)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
