"""Deterministic random sampling of hyperparameters.

A search space is JSON-serializable and maps each parameter to a distribution name and its
arguments, such as ``{"eta": ["log_uniform", 0.0001, 0.1]}``. Each sample is derived from a hash of
the seed, experiment, trial and parameter, so it is independent of all other samples.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.runtime import create_local_df

SearchSpace = Mapping[str, Sequence]

_HEX_DIGITS = 12


def constant(_unit: Column, value: Any) -> Column:
    """Return ``value`` for every trial."""
    return F.lit(value)


def integers(unit: Column, first: int, last: int) -> Column:
    """Sample an integer uniformly from ``first`` to ``last``, inclusive."""
    return (F.floor(unit * (last - first + 1)) + first).cast("int")


def choice(unit: Column, *values: Any) -> Column:
    """Sample uniformly from the given values."""
    return F.get(F.lit(list(values)), integers(unit, 0, len(values) - 1))


def powers_of_two(unit: Column, first: int, last: int) -> Column:
    """Sample a power of two uniformly from ``2 ** first`` to ``2 ** last``, inclusive."""
    return choice(unit, *(2**exponent for exponent in range(first, last + 1)))


def uniform(unit: Column, low: float, high: float) -> Column:
    """Sample uniformly between ``low`` and ``high``."""
    return low + unit * (high - low)


def log_uniform(unit: Column, low: float, high: float) -> Column:
    """Sample between ``low`` and ``high``, uniformly on a log scale."""
    return low * F.exp(unit * math.log(high / low))


DISTRIBUTIONS = {
    distribution.__name__: distribution
    for distribution in (
        constant,
        integers,
        choice,
        powers_of_two,
        uniform,
        log_uniform,
    )
}


def override_space(space: SearchSpace, overrides: SearchSpace | None) -> SearchSpace:
    """Return the search space with ``overrides`` applied, rejecting unknown parameters."""
    unknown = set(overrides or ()) - set(space)
    if unknown:
        raise ValueError(
            f"unknown parameters {sorted(unknown)}; known are {list(space)}"
        )
    return {**space, **(overrides or {})}


def _sample_parameter(
    seed: int, parameter: str, distribution: str, *args: Any
) -> Column:
    if distribution not in DISTRIBUTIONS:
        raise ValueError(
            f"unknown distribution {distribution}; known are {list(DISTRIBUTIONS)}"
        )
    digest = F.md5(
        F.concat_ws(":", F.lit(f"{seed}:{parameter}"), "trial", "experiment")
    )
    hash_value = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("double")
    return DISTRIBUTIONS[distribution](hash_value / 16.0**_HEX_DIGITS, *args)


def sample_trials(
    experiments: DataFrame, space: SearchSpace, trials: int, seed: int
) -> DataFrame:
    """Sample trials 1 to ``trials`` for each row's ``experiment``, one column per parameter."""
    if trials < 1:
        raise ValueError(f"a search needs at least one trial, not {trials}")
    trial_numbers = F.explode(F.sequence(F.lit(1), F.lit(trials)))
    return experiments.select("experiment", trial_numbers.alias("trial")).withColumns(
        {
            parameter: _sample_parameter(seed, parameter, *spec)
            for parameter, spec in space.items()
        }
    )


def sample_trial_settings(
    spark: SparkSession, experiment: str, space: SearchSpace, trials: int, seed: int
) -> dict[int, dict[str, Any]]:
    """Return the sampled hyperparameters for one experiment, keyed by trial number."""
    experiment_df = create_local_df(
        spark, [{"experiment": experiment}], "experiment string"
    )
    rows = sample_trials(experiment_df, space, trials, seed).collect()
    return {row["trial"]: {name: row[name] for name in space} for row in rows}
