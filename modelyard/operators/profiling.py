"""Column profiling, and inference and validation of data quality expectations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from modelyard.functions.expressions import literal_array, named
from modelyard.functions.numbers import finite, population_std
from modelyard.operators import ordering
from modelyard.operators.ranking import top_k
from modelyard.runtime import materialize

# Rank error of 1 in 10,000, and about 0.8 percent standard error in distinct counts.
QUANTILE_ACCURACY = 10_000
SKETCH_PRECISION = 14


def aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, Column],
    statistics: Callable[[Column], Mapping[str, Column]],
    label: str = "measure",
    **shared: Column,
) -> DataFrame:
    """Compute ``statistics`` in a single wide aggregation, returning one row per group and column.

    ``label`` is the output column that holds the input column's name. ``shared`` aggregates are
    computed per group and repeated on each of its rows.
    """
    records = [
        F.struct(F.lit(name).alias(label), *named(statistics(value)))
        for name, value in columns.items()
    ]
    wide_df = df.groupBy(*keys).agg(F.array(*records).alias("_records"), *named(shared))
    return wide_df.select(*keys, F.inline("_records"), *shared)


def nullify_missing_values(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return an expression per column, with numbers cast to double and non-finite ones nulled."""
    return {
        name: (
            finite(name)
            if isinstance(df.schema[name].dataType, NumericType)
            else F.col(name)
        )
        for name in columns
    }


def summarize_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], **shared: Column
) -> DataFrame:
    """Compute counts, mean, std, min and max per group and measure. Supports streaming input."""
    row_count = F.count("*")

    def statistics(value: Column) -> dict[str, Column]:
        return {
            "n_present": F.count(value),
            "n_missing": row_count - F.count(value),
            "n_zero": F.count_if(value == 0),
            "mean": F.avg(value),
            "std": population_std(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return aggregate_per_column(
        df, keys, nullify_missing_values(df, measures), statistics, **shared
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the exact median per group and measure from cumulative counts of distinct values."""
    group_keys = [*keys, "measure"]
    counts = (
        df.unpivot(list(keys), list(measures), "measure", "value")
        .where(finite("value").isNotNull())
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("n"))
    )
    scans = {"through": ordering.running_sum("n"), "total": ordering.group_sum("n")}
    middle_values = ordering.scan(counts, group_keys, ["value"], scans).where(
        "2 * through >= total AND 2 * (through - n) <= total"
    )
    return middle_values.groupBy(*group_keys).agg(F.avg("value").alias("median"))


def approximate_deciles(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Estimate each measure's deciles and distinct count using fixed-size mergeable sketches."""
    quantiles = F.lit([decile / 10 for decile in range(1, 10)])

    def statistics(value: Column) -> dict[str, Column]:
        value_hash = F.when(value.isNotNull(), F.xxhash64(value))
        return {
            "n": F.count(value),
            "deciles": F.percentile_approx(value, quantiles, QUANTILE_ACCURACY),
            "approx_distinct": F.hll_sketch_estimate(
                F.hll_sketch_agg(value_hash, SKETCH_PRECISION)
            ),
        }

    estimates = aggregate_per_column(
        df, [], nullify_missing_values(df, measures), statistics
    )
    return estimates.select(
        "*", F.posexplode("deciles").alias("position", "estimate")
    ).select(
        "measure",
        (F.col("position") + 1).alias("decile"),
        "n",
        "estimate",
        "approx_distinct",
    )


def category_counts(
    df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Count each value of the string columns, including null, as ``(column_name, category, n)``."""
    id_columns = [name for name in df.columns if name not in columns]
    unpivoted = df.unpivot(id_columns, list(columns), "column_name", "category")
    return unpivoted.groupBy("column_name", "category").agg(
        F.count("*").alias("n"), *named(aggregates)
    )


def top_k_categories(counts: DataFrame, k: int) -> DataFrame:
    """Return each column's ``k`` most frequent non-null categories, with the rank in ``place``."""
    non_null_counts = counts.where(F.col("category").isNotNull())
    return top_k(non_null_counts, ["column_name"], [F.desc("n"), "category"], k)


def profile_categories(df: DataFrame, columns: Sequence[str], top_n: int) -> DataFrame:
    """Return each string column's ``top_n`` most frequent values with column-level statistics."""
    counts = materialize(category_counts(df, columns))
    category, n = F.col("category"), F.col("n")
    n_present = F.sum(F.when(category.isNotNull(), n))
    column_stats = counts.groupBy("column_name").agg(
        (F.sum(n) - n_present).alias("n_missing"),
        F.count(category).alias("n_distinct"),
        (F.sum(F.length(category) * n) / n_present).alias("mean_length"),
    )
    top_values = top_k_categories(counts, top_n).select(
        "column_name", "place", "category", "n"
    )
    return top_values.join(column_stats, "column_name")


def infer_expectations(
    df: DataFrame, columns: Sequence[str], max_domain: int
) -> DataFrame:
    """Infer each column's type, nullability and, for low-cardinality strings, allowed values."""
    row_count = F.count("*")

    def statistics(value: Column) -> dict[str, Column]:
        n_present = F.count(value)
        return {
            "required": n_present == row_count,
            "present_share": F.try_divide(n_present, row_count),
        }

    dtypes = dict(df.dtypes)
    dtype_map = F.create_map(
        *(F.lit(text) for name in columns for text in (name, dtypes[name]))
    )
    completeness = aggregate_per_column(
        df, [], nullify_missing_values(df, columns), statistics, "column_name"
    ).select(
        "column_name",
        dtype_map[F.col("column_name")].alias("data_type"),
        "required",
        "present_share",
    )
    string_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    if not string_columns:
        return completeness.withColumn("allowed", F.lit(None).cast("array<string>"))

    # Collecting max_domain + 1 values is enough to detect that a column exceeds the limit.
    domains = (
        top_k_categories(category_counts(df, string_columns), max_domain + 1)
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list("category")).alias("allowed"))
    )
    allowed_values = F.coalesce("allowed", F.array())
    has_domain = (F.col("data_type") == "string") & (
        F.size(allowed_values) <= max_domain
    )
    return completeness.join(domains, "column_name", "left").withColumn(
        "allowed", F.when(has_domain, allowed_values)
    )


def expectation_anomalies(batch: DataFrame, expectations: DataFrame) -> DataFrame:
    """Validate a batch and return ``(column_name, kind, n_rows)`` for each violated expectation.

    The kinds are ``new_column``, ``missing_column``, ``wrong_type``, ``unexpected_null`` and
    ``out_of_domain``. The expectations, one row per column, are checked in a single aggregation.
    """
    expected = {row["column_name"]: row for row in expectations.collect()}
    dtypes, all_rows = dict(batch.dtypes), F.lit(True)
    checks = {
        (name, "missing_column"): all_rows for name in expected if name not in dtypes
    }
    for name, value in nullify_missing_values(batch, batch.columns).items():
        if name not in expected:
            checks[name, "new_column"] = all_rows
        elif dtypes[name] != expected[name]["data_type"]:
            checks[name, "wrong_type"] = all_rows
        else:
            checks[name, "unexpected_null"] = value.isNull() & F.lit(
                expected[name]["required"]
            )
            if expected[name]["allowed"] is not None:
                domain = literal_array(expected[name]["allowed"], "string")
                checks[name, "out_of_domain"] = ~F.array_contains(domain, value)
    violation_counts = [
        F.struct(F.lit(name), F.lit(kind), F.count_if(failed))
        for (name, kind), failed in checks.items()
    ]
    wide_df = batch.agg(F.array(*violation_counts).alias("findings"))
    results_df = wide_df.select(
        F.inline("findings").alias("column_name", "kind", "n_rows")
    )
    return results_df.where("n_rows > 0")
