"""Mix data sources according to a curriculum whose weights change during training.

The integral of a source's schedule gives its cumulative token demand at any point in training. Its documents are
randomly ordered and repeated for each epoch, and each is positioned where the demand reaches its midpoint token.
Sorting all documents by position interleaves the sources as scheduled. Only DataFrame operations are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from martwright.llm.documents import flatten_struct
from martwright.llm.offsets import (
    slice_totals,
    with_offset,
    with_rank,
    with_shuffle_key,
)
from martwright.locations import materialize


class Mix(NamedTuple):
    targets: DataFrame  # One row per `source`: `source_size`, integrated `weight` and `target` token count
    draws: DataFrame  # Sampled documents in training order, one row per use, with `epoch` and `position` (0 to 1)


def word_count(text: str | Column = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mix_by_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Sample whole documents of `size` tokens each until the mix has `budget` times the token count of `docs`.

    `schedule` has one row per `source` with `weights`: two or more non-negative values, evenly spaced from the start
    to the end of training and linearly interpolated. The budget is allocated in proportion to each source's weight
    integral. Sources are capped at `max_epochs` epochs, and any shortfall is redistributed to the others. Every
    source ends within half a document of its target, and the result does not depend on how `docs` is partitioned.

    A null source is treated as a regular source. Sources without a schedule and documents whose size is null or 0
    are not sampled. Duplicate rows and rows with null ids are separate documents. Empty input produces empty output.
    Existing columns named `epoch` or `position` are overwritten.
    """
    source_key = struct("source").alias("stream")
    tokens = col("tokens")
    sized = docs.select(
        struct("*").alias("row"),
        source_key,
        coalesce(size, lit(0)).cast("long").alias("tokens"),
    )
    keyed = with_shuffle_key(sized, lit(seed), "row.doc_id", tokens)
    slices = materialize(slice_totals(keyed, "stream", tokens))

    source_sizes = slices.groupBy("stream").agg(
        F.sum("slice_total").alias("source_size")
    )
    curves = schedule.select(
        source_key, col("weights").cast("array<double>")
    ).withColumn("areas", _cumulative_weight_integrals("weights"))
    weight = coalesce(element_at("areas", -1) / (F.size("areas") - 1), lit(0.0))
    sources = materialize(
        source_sizes.join(curves, "stream", "left").withColumn("weight", weight)
    )
    sources = sources.withColumn(
        "target", _capped_token_target(sources, budget, max_epochs)
    )

    keyed = with_offset(
        keyed,
        slices.join(sources, "stream"),
        "stream",
        tokens,
        ties=[xxhash64(to_json("row"))],
    )
    midpoint = col("offset") + tokens / 2
    num_epochs = when(
        tokens > 0, ceil((col("target") - midpoint) / col("source_size")).cast("int")
    )
    samples = keyed.withColumn(
        "epoch", explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1)))
    )
    target_fraction = (col("epoch") * col("source_size") + midpoint) / col("target")
    samples = _with_schedule_position(samples, target_fraction).orderBy(
        "position", "stream", "epoch", "offset"
    )
    return Mix(
        targets=sources.select("stream.source", "source_size", "weight", "target"),
        draws=flatten_struct(samples, "row", "epoch", "position"),
    )


def ramp_schedule(docs: DataFrame, cycle_length: int = 3) -> DataFrame:
    """Build a linear schedule in which source weights start equal and average 1, 2, ... `cycle_length` overall.

    Weights are assigned round-robin to the sources in code point order, nulls last.
    """
    ranked = with_rank(docs.select("source").distinct(), asc_nulls_last("source"))
    mean_weight = col("rank") % cycle_length + 1.0
    return ranked.select(
        "source", array(lit(1.0), 2 * mean_weight - 1).alias("weights")
    )


def _cumulative_weight_integrals(weights_col: str) -> Column:
    """Compute the cumulative trapezoidal integral of the weights at each step, using unit step width."""
    return expr(
        f"aggregate(sequence(1, size({weights_col}) - 1), array(0D),"
        f" (areas, i) -> array_append(areas, areas[i - 1] + ({weights_col}[i - 1] + {weights_col}[i]) / 2))"
    )


def _capped_token_target(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's token target, increasing the tokens per unit weight until no more sources are capped."""
    weight = col("weight")
    cap = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget * total_tokens - capped_tokens) / uncapped_weight)
            <= scale
        ):
            return least(weight * scale, cap)
        scale = next_scale


def _with_schedule_position(samples: DataFrame, target_fraction: Column) -> DataFrame:
    """Add `position`: the point in training at which the source reaches `target_fraction` of its token target."""
    samples = samples.withColumn("area", target_fraction * element_at("areas", -1))
    step = (
        F.size(F.filter("areas", lambda cumulative_area: cumulative_area < col("area")))
        - 1
    )
    samples = samples.withColumn("step", least(step, F.size("areas") - 2))
    step = col("step")
    remaining_area = col("area") - get("areas", step)
    w0 = get("weights", step)
    w1 = get("weights", step + 1)
    # Solve w0 * x + (w1 - w0) * x^2 / 2 = remaining_area, in a form that also holds when the weight is constant.
    step_fraction = (
        2
        * remaining_area
        / (w0 + sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * remaining_area, lit(0.0))))
    )
    return samples.withColumn(
        "position", (step + step_fraction) / (F.size("areas") - 1)
    )
