"""Hypergeometric sampling as Spark SQL expressions, in constant time regardless of population size.

Uses the ratio-of-uniforms method (Stadlober, "Sampling from Poisson, binomial and hypergeometric distributions",
1989). Random values are hashed from a seed column, so results are deterministic across task retries.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# The acceptance rate is at least 1 in 5, so the probability that every attempt is rejected is below 1e-19.
MAX_ATTEMPTS = 200

# Stirling's series is accurate to 1e-10 once its argument is shifted up by this amount.
STIRLING_SHIFT = 8


def hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the `successes` items appear among `draws` items taken from `total` without replacement."""
    success_rate = successes / greatest(total, lit(1))
    variance = (
        draws
        * success_rate
        * (1 - success_rate)
        * (total - draws)
        / greatest(total - 1, lit(1))
    )
    width = 2 * math.sqrt(2 / math.e) * sqrt(variance + 0.5) + (
        3 - 2 * math.sqrt(3 / math.e)
    )
    lower = greatest(lit(0), draws + successes - total)
    upper = least(successes, draws)
    mode = least(
        greatest(floor((draws + 1) / (total + 2) * (successes + 1)), lower), upper
    )

    def log_pmf_ratio(candidate: Column) -> Column:
        step = candidate - mode
        cells = array(
            mode, total - successes - draws + mode, successes - mode, draws - mode
        )
        log_ratios = zip_with(
            cells, array(step, step, -step, -step), _log_factorial_ratio
        )
        return aggregate(log_ratios, lit(0.0), lambda acc, log_ratio: acc - log_ratio)

    def propose(attempt: Column) -> Column:
        u, v = (
            (shiftrightunsigned(xxhash64(seed, attempt, lit(n)), 12) + 0.5) / 2.0**52
            for n in range(2)
        )

        def accept_or_null(candidate: Column) -> Column:
            return when(
                candidate.between(lower, upper),
                when(2 * log(u) <= log_pmf_ratio(candidate), candidate),
            )

        return _evaluate_once(
            floor(draws * success_rate + 0.5 + width * (v - 0.5) / u), accept_or_null
        )

    attempts = sequence(lit(1), lit(MAX_ATTEMPTS))
    initial = lit(None).cast("long")
    return coalesce(
        aggregate(
            attempts, initial, lambda acc, attempt: coalesce(acc, propose(attempt))
        ),
        mode,
    )


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample `draws` items without replacement from categories of sizes `counts` and return the count per category."""

    def make_state(total: Column, remaining: Column, drawn: Column) -> Column:
        return struct(
            total.alias("total"), remaining.alias("left"), drawn.alias("drawn")
        )

    def sample_category(state: Column, count: Column) -> Column:
        total, remaining = state["total"], state["left"]
        return _evaluate_once(
            hypergeometric(
                count, total, remaining, xxhash64(seed, size(state["drawn"]))
            ),
            lambda sampled: make_state(
                total - count,
                remaining - sampled,
                array_append(state["drawn"], sampled),
            ),
        )

    population = aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)
    return aggregate(
        counts,
        make_state(population, draws, array().cast("array<bigint>")),
        sample_category,
    )["drawn"]


def _log_factorial_ratio(n: Column, step: Column) -> Column:
    """Compute log((n + step)! / n!), avoiding catastrophic cancellation between large logarithms."""
    start = n + (STIRLING_SHIFT + 1.0)
    end = start + step

    def correction(z: Column) -> Column:
        return z**-1 / 12 - z**-3 / 360 + z**-5 / 1260

    log_ratio = (
        (start - 0.5) * log1p(step / start)
        + step * (log(end) - 1)
        + correction(end)
        - correction(start)
    )
    shifts = sequence(lit(1), lit(STIRLING_SHIFT))
    return aggregate(
        shifts, log_ratio, lambda acc, shift: acc - log1p(step / (n + shift))
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]
