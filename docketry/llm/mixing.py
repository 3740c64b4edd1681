"""Mixing sources by weights that change in the course of training. Only built-in functions run.

A source's ``schedule`` lists its weight at evenly spaced points from the start of training to the
end, with straight lines between them. The area under it decides how many words the source gets.
Its documents are shuffled and laid end to end, epoch after epoch, and each is placed at the moment
at which the schedule has demanded the words before its middle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.corpus import WORD_PATTERN, empty_if_null
from docketry.operators.joins import lookup_join
from docketry.operators.running import with_preceding_sums
from docketry.runtime import materialize


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """The stored ``size`` in words of each ``doc_id`` and ``source``; a null text has none.

    Rows that repeat both count as one document of their joint size, and are drawn together.
    """
    n_words = F.regexp_count(empty_if_null("text"), F.lit(WORD_PATTERN))
    sizes = docs.groupBy("doc_id", "source").agg(F.sum(n_words).alias("size"))
    return materialize(sizes, "sizes")


def assign_schedules(
    sizes: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Deal ``schedules`` out to the sources in turn, by code point, with the null source last."""
    sources = sizes.select("source").distinct()
    ranked = with_preceding_sums(
        sources, [], [F.asc_nulls_last("source")], rank=F.lit(1)
    )
    choices = F.array(*(F.lit([float(weight) for weight in one]) for one in schedules))
    turn = (F.col("rank") % len(schedules)).cast("int")
    return ranked.select("source", choices[turn].alias("schedule"))


def compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """``source_size``, mean ``weight`` and ``target`` in words for each source, with its schedule.

    The sources share ``budget`` times all words by weight. A target stops at ``max_epochs`` times
    the source's size, and the excess goes to the others. Null is a source like any other. A source
    without a schedule gets nothing. Schedules need two or more weights, none negative.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    listed = schedules.groupBy(_source_join_key()).agg(
        F.max("schedule").alias("schedule")
    )
    schedule = F.coalesce(F.col("schedule").cast("array<double>"), F.lit([0.0, 0.0]))
    is_usable = (F.size(schedule) >= 2) & F.forall(schedule, lambda weight: weight >= 0)
    refusal = F.raise_error("A schedule needs two or more weights, none negative")
    sources = materialize(
        totals.select("*", _source_join_key())
        .join(listed, "_source", "left")
        .withColumn("schedule", F.when(is_usable, schedule).otherwise(refusal))
        .select(
            "source",
            "source_size",
            "schedule",
            F.array_max(_cumulative_schedule_areas()).alias("weight"),
        ),
        "sources",
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    [[all_words, all_weight]] = sources.agg(
        F.sum("source_size"), F.sum(weight)
    ).collect()

    # Sources reach their caps in the order of cap by weight. Supposing that exactly the first few
    # do gives a rate of words per weight for the others; the true rate is the highest of these.
    ranked = with_preceding_sums(
        sources.filter(weight > 0),
        [],
        [cap / weight, "source"],
        capped=cap,
        spent=weight,
    )
    words_left = F.lit(all_words) * budget - F.col("capped")
    rate_left = words_left / F.greatest(F.lit(all_weight) - F.col("spent"), weight)
    [[rate]] = ranked.agg(F.max(rate_left)).collect()
    return sources.withColumn(
        "target", F.least(cap.cast("double"), weight * (rate or 0.0))
    )


def sample_documents(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """For each document, the ``positions`` from 0 to 1 at which training sees it, and ``taken``.

    Documents are taken whole, so a source's ``taken`` words miss its target by half a document at
    most. A document without words is never taken. The result depends only on the rows and ``seed``.
    """
    ticket = F.xxhash64(F.lit(seed), "doc_id")
    lined_up = with_preceding_sums(sizes, ["source"], [ticket, "doc_id"], before="size")
    by_source = targets.select(
        _source_join_key(),
        "source_size",
        "target",
        "weight",
        "schedule",
        _cumulative_schedule_areas().alias("areas"),
    )
    placed = lookup_join(
        lined_up.select("*", _source_join_key()), by_source, ["_source"]
    )

    size = F.col("size")
    epoch_words = F.col("source_size")
    target = F.col("target")
    middle = F.col("before") + size / 2
    n_draws = F.when(
        (size > 0) & (middle < target), F.ceil((target - middle) / epoch_words)
    )
    n_draws = F.zeroifnull(n_draws)
    positions = F.transform(
        F.array_repeat(middle, n_draws.cast("int")),
        lambda words, epoch: _position_at_area(
            (words + epoch * epoch_words) / target * F.col("weight")
        ),
    )
    return placed.select(
        *sizes.columns,
        "source_size",
        "target",
        (size * n_draws).alias("taken"),
        positions.alias("positions"),
    )


def arrange_in_training_order(docs: DataFrame, draws: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, once for each draw and range-sorted by position."""
    key = F.struct("doc_id", "source").alias("key")
    rows = docs.select(key, F.struct("*").alias("row"))
    taken = materialize(draws.filter("taken > 0").select(key, "positions"), "draws")
    return (
        lookup_join(rows, taken, ["key"], "inner")
        .select("key", "row", F.explode("positions").alias("position"))
        .orderBy("position", "key")
        .select("row.*")
    )


def _source_join_key() -> Column:
    """The source as a join key under which null equals null."""
    return F.struct("source").alias("_source")


def _cumulative_schedule_areas() -> Column:
    """The area under ``schedule`` from the start to each of its points."""
    weights = F.col("schedule")

    def up_to(weight: Column, point: Column) -> Column:
        total = F.aggregate(
            F.slice(weights, 1, point + 1), F.lit(0.0), lambda a, b: a + b
        )
        return (total - (weights[0] + weight) / 2) / (F.size(weights) - 1)

    return F.transform(weights, up_to)


def _position_at_area(area: Column) -> Column:
    """The moment at which the area under ``schedule`` reaches ``area``, which is above 0."""
    weights, areas = F.col("schedule"), F.col("areas")
    n_segments = F.size(weights) - 1
    passed = F.size(F.filter(areas, lambda reached: reached < area))
    segment = F.least(passed, n_segments) - 1
    start = weights[segment]
    rise = weights[segment + 1] - weights[segment]
    rest = (area - areas[segment]) * n_segments
    # The root of start * x + rise * x² / 2 = rest, in the form that also holds without a rise.
    reached = F.sqrt(F.greatest(start * start + 2 * rise * rest, F.lit(0.0)))
    within = F.least(F.try_divide(2 * rest, start + reached), F.lit(1.0))
    return (segment + within) / n_segments
