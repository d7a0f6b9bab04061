"""Mix sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.tables import broadcast_if_small, written

LARGEST_DRAW = 500.0  # exp(-rate) stays a normal double; a larger rate is the sum of several draws


def tempered_weights(docs: DataFrame, power: float) -> DataFrame:
    """Target weight of each source: its characters to the given power (1: as they are, 0: all sources alike)."""
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)))
    return docs.groupBy("source").agg(F.pow(size.cast("double"), F.lit(power)).alias("weight"))


def _poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to a negligible rest."""
    first = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")), first,
        lambda at, k: F.struct(
            (at["p"] * rate / k).alias("p"),
            F.concat(at["sums"], F.array(F.element_at(at["sums"], -1) + at["p"] * rate / k)).alias("sums")),
        lambda at: at["sums"])


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float) -> DataFrame:
    """Mean copies of a document per source, so that characters follow the weights and sum to ``epochs`` times the input.

    Sources without a weight, or with a negative one, get none.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("chars"))
    weights = weights.groupBy(F.col("source").alias("w_source")).agg(F.sum(F.greatest("weight", F.lit(0.0))).alias("weight"))
    sizes = written(sizes.join(weights, F.col("source").eqNullSafe(F.col("w_source")), "left").drop("w_source"), "sizes")
    chars, weight = sizes.filter("chars > 0").agg(F.sum("chars"), F.sum("weight")).first()
    if not weight:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    share = F.coalesce("weight", F.lit(0.0)) / F.lit(weight)
    return sizes.select("source", F.when(F.col("chars") > 0, share * F.lit(epochs * chars) / F.col("chars")).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights, in random order.

    ``weights`` holds (source, weight); weights need not sum to one, and a
    null source is a source.  Each document is repeated a Poisson number of
    times around its source's rate, found by inverting the distribution at a
    hash of its doc_id, text and ``seed``: the same input gives the same mix.
    Only rows that repeat both are repeated alike, so each row without a doc_id is
    drawn by its text; sources without text are left out.  Returns the columns of ``docs``.
    """
    rates = repetition_rates(docs, weights, epochs)
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_DRAW), F.lit(1)).cast("int")
    rates = written(
        rates.withColumn("draws", draws).select("source", "draws", _poisson_steps(F.col("rate") / F.col("draws")).alias("steps")), "rates")

    def copies(total: Column, draw: Column) -> Column:
        at = F.shiftrightunsigned(F.xxhash64(F.lit(seed), draw, F.col("row_key")), 11) / F.lit(float(1 << 53))
        return total + F.size(F.filter("steps", lambda step: step <= at))

    repeated = (
        docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
        .join(broadcast_if_small(rates), F.col("doc.source").eqNullSafe(F.col("source")))
        .withColumn("copies", F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), copies))
        .filter("copies > 0")
        .select("doc", "row_key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    )
    order = F.xxhash64(F.lit(seed + 1), "row_key", "copy")
    return repeated.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("doc.*")
