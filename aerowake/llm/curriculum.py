"""Mix data sources using weights that change over the course of training.

A schedule is a ``source, weights`` row giving the source's weight at evenly spaced knots from the
start of training (0) to the end (1), linearly interpolated in between. Its integral determines how
many words the source contributes. Each source is shuffled and repeated over multiple epochs, and a
document is assigned the position at which the source's cumulative demand reaches its midpoint.
A range sort on that position interleaves the sources into a single training order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowake.llm.frames import hash_range_bucket, row_as_struct
from aerowake.llm.words import WORD_PATTERN
from aerowake.workspace import materialize


def build_diverging_schedules(docs: DataFrame) -> DataFrame:
    """Build schedules that start equal and diverge, with mean weights 1, 2, 3, 1, ... by source.

    Sources are sorted by code point, with nulls last.
    """
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(F.lit(2.0), 2.0 * (source_index % 3))
    return docs.select("source").distinct().select("source", weights.alias("weights"))


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    carry: bool = False,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken, positions, places`` per document.

    A total of ``budget`` times the corpus word count is allocated to sources by mean weight. Each
    source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others.
    Documents are never split, so a source misses its ``target`` by at most half a document.
    ``positions`` holds the training progress at each occurrence of the document, and ``places``
    holds that occurrence's index in the training order, contiguous from 0. If ``carry`` is set,
    the input row is included as ``document``.

    Null is treated as a regular source. Documents with no words and sources with no schedule or
    zero weight are never sampled. Null and negative weights count as 0, and if a source has
    multiple schedules, the greatest is used. Duplicate rows and rows with null ids are separate
    documents. The result is independent of row order and partitioning. Empty input returns no rows.
    """
    plan = _assign_positions(docs, schedules, budget, max_epochs, seed, carry)
    plan = materialize(plan.withColumn("row", F.monotonically_increasing_id()))
    stream_indices = F.coalesce("places", F.array().cast("array<long>"))
    return plan.join(
        _compute_stream_indices(_explode_in_training_order(plan, "row")), "row", "left"
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size(stream_indices)).alias("taken"),
        "positions",
        stream_indices.alias("places"),
        *["document"] * carry,
    )


def mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the range-sorted training stream of :func:`plan_mix`: ``position, epoch, document``."""
    plan = _assign_positions(docs, schedules, budget, max_epochs, seed, carry=True)
    return _explode_in_training_order(plan, "document")


def _assign_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int,
    carry: bool,
) -> DataFrame:
    """Return each document with its source's statistics and its training ``positions``."""
    doc_stats = docs.select(
        "doc_id",
        "source",
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"),
        *([row_as_struct()] if carry else []),
    )
    # Used twice, so materialize it unless it includes the text, which is cheaper to re-read.
    doc_stats = doc_stats if carry else materialize(doc_stats)
    bucket_key = F.struct(
        "source", hash_range_bucket(F.col("order"), doc_stats.count()).alias("range")
    )
    doc_stats = doc_stats.withColumn("stretch", bucket_key)

    bucket_window = Window.partitionBy("stretch").orderBy("order", "doc_id", "size")
    cumulative_words = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offsets = doc_stats.join(
        _compute_range_offsets(doc_stats, schedules, budget, max_epochs), "stretch"
    ).withColumn("middle", F.col("words_before") + cumulative_words - F.col("size") / 2)

    size, midpoint, source_size, target = map(
        F.col, ("size", "middle", "source_size", "target")
    )
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    offsets = F.transform(epochs, lambda epoch: epoch * source_size + midpoint)
    selected_offsets = F.filter(offsets, lambda offset: (offset < target) & (size > 0))
    positions = F.transform(
        selected_offsets,
        lambda offset: _invert_cumulative_demand(offset / target * F.col("weight")),
    )
    return doc_offsets.withColumn("positions", positions).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "middle",
        "positions",
        *["document"] * carry,
    )


def _explode_in_training_order(plan: DataFrame, column: str) -> DataFrame:
    """Explode the plan to one range-sorted row per occurrence: ``position``, ``epoch``, ``column``."""
    occurrences = plan.select("*", F.posexplode("positions").alias("epoch", "position"))
    ordered = occurrences.orderBy("position", "source", "epoch", "middle")
    return ordered.select("position", "epoch", column)


def _compute_stream_indices(stream: DataFrame) -> DataFrame:
    """Collect each ``row``'s global indices in a sorted stream as ``places``.

    Only the per-partition counts are shuffled to a single task.
    """
    monotonic_id = F.monotonically_increasing_id().alias("serial")
    occurrences = materialize(
        stream.select("row", F.spark_partition_id().alias("range"), monotonic_id)
    )
    partition_stats = occurrences.groupBy("range").agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    preceding_count = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    offsets = partition_stats.select(
        "range", (preceding_count - F.col("first")).alias("shift")
    )
    stream_indices = F.sort_array(F.collect_list(F.col("serial") + F.col("shift")))
    return (
        occurrences.join(F.broadcast(offsets), "range")
        .groupBy("row")
        .agg(stream_indices.alias("places"))
    )


def _compute_range_offsets(
    doc_stats: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each hash bucket's starting word offset within its source, with source statistics."""
    bucket_sizes = materialize(
        doc_stats.groupBy("stretch").agg(F.sum("size").alias("words"))
    )
    bucket_sizes = bucket_sizes.withColumn(
        "key", F.struct(F.col("stretch.source").alias("source"))
    )
    sources = bucket_sizes.groupBy("key").agg(F.sum("words").alias("source_size"))
    sources = sources.join(_integrate_schedules(schedules), "key", "left").fillna(
        {"weight": 0.0}
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("stretch.range")
    )
    return (
        bucket_sizes.withColumn("words_before", cumulative_words - F.col("words"))
        .join(_with_targets(sources, budget, max_epochs), "key")
        .drop("key", "words")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``weights``, cumulative ``demand`` at each knot, and mean ``weight``."""
    clipped_weights = F.transform(
        F.max("weights"), lambda w: F.greatest(w.cast("double"), F.lit(0.0))
    )
    weights = F.col("weights")
    n_segments = F.size(weights) - 1

    def integrate_to_knot(_: Column, knot: Column) -> Column:
        total = F.aggregate(
            F.slice(weights, 1, knot + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return (total - (weights[0] + weights[knot]) / 2) / n_segments

    return (
        schedules.groupBy(F.struct("source").alias("key"))
        .agg(
            F.when(
                F.size(clipped_weights) == 1, F.concat(clipped_weights, clipped_weights)
            )
            .otherwise(clipped_weights)
            .alias("weights")
        )
        .filter(n_segments > 0)
        .withColumn("demand", F.transform(weights, integrate_to_knot))
        .withColumn("weight", F.element_at("demand", -1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, capping each source at its limit. Expects one row per source.

    Sources are exhausted in order of ``limit / weight``. For each source, assuming all preceding
    ones are exhausted gives a candidate rate of words per unit weight for the rest. The actual
    rate is the maximum of these candidates.
    """
    weight, limit = F.col("weight"), F.col("limit")
    exhaustion_order = Window.orderBy(F.try_divide(limit, weight), "key")
    preceding_window = exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)
    full_window = exhaustion_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_budget = budget * F.sum("source_size").over(full_window)
    remaining_words = word_budget - F.zeroifnull(F.sum(limit).over(preceding_window))
    remaining_weight = F.sum(weight).over(full_window) - F.zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    return (
        sources.withColumn(
            "limit", max_epochs * F.col("source_size") * (weight > 0).cast("int")
        )
        .withColumn("rate", F.try_divide(remaining_words, remaining_weight))
        .withColumn("target", F.least(limit, weight * F.max("rate").over(full_window)))
        .drop("limit", "rate")
    )


def _invert_cumulative_demand(demand: Column) -> Column:
    """Invert the source's piecewise-quadratic cumulative demand to get a training position."""
    weights = F.col("weights")
    n_segments = F.size("weights") - 1
    segment = F.size(F.filter("demand", lambda knot_demand: knot_demand < demand)) - 1
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    area = (demand - F.col("demand")[segment]) * n_segments
    weight_at_position = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * area, F.lit(0.0))
    )
    segment_fraction = F.least(
        F.try_divide(2 * area, start_weight + weight_at_position), F.lit(1.0)
    )
    return (segment + segment_fraction) / n_segments
