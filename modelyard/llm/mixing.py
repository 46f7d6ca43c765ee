"""Mix data sources to target weights that vary over training, using only Spark SQL.

A source's *schedule* is a piecewise-linear weight function with equally spaced knots from the start
to the end of training. Its integral determines the source's total word allocation, and its running
integral is the source's cumulative demand. Each source's documents are put in a seeded random order
that repeats every epoch, and a document is scheduled when the demand reaches its midpoint.
Inverting the demand gives the training progress at that point, and a range sort on progress gives
the training order.

Running totals use :func:`modelyard.operators.ordering.scan`, so no source has to fit in a single
task, and the sources table is never collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import (
    deduplicate_by_id,
    stored,
    temp_column_name,
    with_struct_fields,
)
from modelyard.operators.joins import LookupTable
from modelyard.operators.ordering import ordinal, running_sum, scan, with_ordinal
from modelyard.runtime import materialize


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in an array to make a null-safe join key."""
    return F.array(F.col("source").cast("string")).alias("source_key")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: list[list[float]]
) -> DataFrame:
    """Assign schedules to sources round-robin, returning ``(source, weights)`` rows.

    Sources are ordered by code point, with null last.
    """
    sources = docs.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    ranked = with_ordinal(sources, [], ["unnamed", "source"], "rank")
    choices = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = (F.col("rank") % len(schedules)).cast("int")
    return ranked.select("source", F.get(choices, schedule_index).alias("weights"))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``knots``, the cumulative ``area`` at each knot, and mean ``weight``."""
    weights = F.col("weights").cast("array<double>")
    is_valid = (F.size(weights) > 0) & F.forall(
        weights, lambda w: (w >= 0) & (w < float("inf"))
    )
    knots = F.when(F.size(weights) == 1, F.concat(weights, weights)).otherwise(weights)
    area_sql = """aggregate(
        sequence(1, size(knots) - 1), array(0D),
        (sums, i) -> array_append(sums, sums[i - 1] + (knots[i - 1] + knots[i]) / 2))"""
    return (
        schedules.where(is_valid)
        .groupBy(_null_safe_source_key())
        .agg(F.max(knots).alias("knots"))
        .withColumn("area", F.expr(area_sql))
        .withColumn("weight", F.expr("element_at(area, -1) / (size(knots) - 1)"))
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap."""
    weight = F.coalesce("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("given"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full <= prev_n_capped or not totals.open_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = (budget * totals.size - totals.given) / totals.open_weight
        prev_n_capped = totals.n_full


def _with_training_progress(samples: DataFrame) -> DataFrame:
    """Add the training ``progress`` (0 to 1) at which a source's demand reaches ``middle`` words.

    Inverts the cumulative demand, which is ``a * t + (b - a) * t^2 / 2`` within a segment that runs
    from weight ``a`` to ``b``.
    """
    column_exprs = {
        "demand": "middle / target * element_at(area, -1)",
        "segment": "size(filter(area, reached -> reached < demand)) - 1",
        "rest": "demand - area[segment]",
        "a": "knots[segment]",
        "b": "knots[segment + 1]",
        "t": "2 * rest / (a + sqrt(greatest(0D, a * a + 2 * (b - a) * rest)))",
        "progress": "(segment + least(t, 1D)) / (size(knots) - 1)",
    }
    for name, expr in column_exprs.items():
        samples = samples.withColumn(name, F.expr(expr))
    return samples


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of ``(doc_id, text, source)`` rows under ``(source, weights)`` schedules.

    The total allocation is ``budget`` times the corpus word count, with each source capped at
    ``max_epochs`` times its own word count. Documents are never split, so a source misses its
    target by at most half a document. The plan depends only on the data and the seed, not on
    partitioning or row order.

    Returns two DataFrames. The first has each document's ``size``, ``source_size`` and ``target``.
    The second has one row per sampled document and epoch: ``size``, ``epoch``, ``progress`` from 0
    to 1, ``position`` in the training order, and ``words_before`` (the cumulative word offset).

    A null source is treated as a regular source. A source contributes nothing if its schedule is
    missing, all zero, or contains a null, negative or non-finite weight. If it has several
    schedules, the greatest is used. Null and blank texts have size 0 and are never sampled. Ties in
    progress are broken by id, then epoch. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the greatest text. Empty input gives empty output; other columns are
    ignored.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    deduped = deduplicate_by_id(
        docs.select("doc_id", "text", "source"), "doc_id", "text", "source"
    )
    sizes = stored(
        deduped.select(
            "doc_id", _null_safe_source_key(), word_count("text").alias("size")
        )
    )
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sources.join(_integrate_schedules(schedules), "source_key", "left")
    )

    hashed = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    cumulative = scan(
        hashed, ["source_key"], ["draw", "doc_id"], {"through": running_sum("size")}
    )
    targets = LookupTable(_allocate_budget(sources, budget, max_epochs), ["source_key"])
    samples = (
        targets.join(cumulative)
        .withColumn("epoch", F.explode(F.lit(list(range(math.ceil(max_epochs))))))
        .withColumn("middle", F.expr("epoch * source_size + through - size / 2"))
        .where("size > 0 AND middle < target")
    )
    plan = scan(
        stored(
            _with_training_progress(samples).select(
                "doc_id", "size", "epoch", "progress"
            )
        ),
        [],
        ["progress", "doc_id", "epoch"],
        {"position": ordinal(), "words_before": running_sum("size")},
    ).withColumn("words_before", F.col("words_before") - F.col("size"))
    return targets.join(sizes).select("doc_id", "size", "source_size", "target"), plan


def mix_sources(docs: DataFrame, schedules: DataFrame, **options: float) -> DataFrame:
    """Return the documents sampled by :func:`plan_mix`, range-sorted into training order.

    Adds ``size``, ``epoch``, ``progress``, ``position`` and ``words_before``, replacing any input
    columns with those names and preserving the rest. Reading the written files in filename order
    gives the curriculum.
    """
    deduped = deduplicate_by_id(docs, "doc_id", "text", "source")
    plan_col = temp_column_name()
    _, plan = plan_mix(deduped, schedules, **options)
    plan_struct = F.struct(*(name for name in plan.columns if name != "doc_id")).alias(
        plan_col
    )
    joined = deduped.join(plan.select("doc_id", plan_struct), "doc_id")
    mixed = with_struct_fields(joined, F.col(plan_col)).drop(plan_col)
    return mixed.repartitionByRange("position").sortWithinPartitions("position")
