"""Regression and classification metrics as aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numbers import rounded_ratio
from modelyard.functions.vectors import argmax, cross_entropy, pixel_sum
from modelyard.operators.ordering import with_batches


def error_metrics(error: Column) -> list[Column]:
    """Return the ``mae``, ``mse`` and ``rmse`` aggregates of an error column, ignoring nulls."""
    mse = F.avg(error * error)
    return [
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    ]


def forecast_metrics(
    windows: DataFrame,
    keys: Sequence[str],
    actual: str = "y",
    forecast: str = "forecast",
) -> DataFrame:
    """Compute ``n_windows`` and error metrics per group, weighting all windows and steps equally.

    ``keys`` may include ``horizon``, the 1-based step of the forecast.
    """
    steps = windows.select("*", F.posexplode(actual).alias("_step", "_actual"))
    n_windows = F.count("*") if "horizon" in keys else F.count_if(F.col("_step") == 0)
    return (
        steps.withColumn("horizon", F.col("_step") + 1)
        .groupBy(*keys)
        .agg(
            n_windows.alias("n_windows"),
            *error_metrics(F.get(forecast, "_step") - F.col("_actual")),
        )
    )


def classification_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    logits_col: str,
    order_col: str,
    batch_size: int,
) -> DataFrame:
    """Compute ``n_images``, ``accuracy`` and the mean cross-entropy ``loss`` per group.

    ``batch_loss`` is the loss a training loop would report: the unweighted mean over consecutive
    mini-batches ordered by ``order_col``, which gives the rows of a partial last batch more weight.
    """
    row_metrics = predictions.select(
        *keys,
        order_col,
        (argmax(logits_col) == F.col("label")).alias("correct"),
        cross_entropy(logits_col, "label").alias("loss"),
    )
    batch_totals = (
        with_batches(row_metrics, keys, [order_col], batch_size)
        .groupBy(*keys, "batch_no")
        .agg(
            F.count("*").alias("n"),
            F.count_if("correct").alias("correct"),
            F.sum("loss").alias("total"),
        )
    )
    n_images = F.sum("n")
    return batch_totals.groupBy(*keys).agg(
        n_images.alias("n_images"),
        (F.sum("correct") / n_images).alias("accuracy"),
        (F.sum("total") / n_images).alias("loss"),
        F.avg(F.col("total") / F.col("n")).alias("batch_loss"),
    )


def class_accuracy(
    predictions: DataFrame, groups: DataFrame, logits_col: str, n_classes: int
) -> DataFrame:
    """Compute the percentage of correct predictions for each row of ``groups`` and true class.

    A class without rows has counts of 0 and a null percentage.
    """
    keys = [*groups.columns, "label"]
    counts = predictions.groupBy(*keys).agg(
        F.count("*").alias("n_images"),
        F.count_if(argmax(logits_col) == F.col("label")).alias("n_correct"),
    )
    group_labels = groups.withColumn(
        "label", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1)))
    )
    return (
        group_labels.join(counts, keys, "left")
        .fillna(0, ["n_images", "n_correct"])
        .withColumn(
            "acc_percentage", rounded_ratio(100 * F.col("n_correct"), F.col("n_images"))
        )
    )


def with_brightness(images: DataFrame, pixels_col: str = "pixels") -> DataFrame:
    """Replace the pixel array with its sum (``brightness``) and length (``n_pixels``)."""
    totals = {"brightness": pixel_sum(pixels_col), "n_pixels": F.size(pixels_col)}
    return images.withColumns(totals).drop(pixels_col)


def mean_intensity(images: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_images`` and the mean pixel value per group of :func:`with_brightness` rows.

    ``mean_pixel`` is unrounded and ``color_avg`` is rounded to two decimals.
    """
    brightness = F.sum("brightness")
    n_pixels = F.sum("n_pixels")
    return images.groupBy(*keys).agg(
        F.count("*").alias("n_images"),
        (brightness / n_pixels).alias("mean_pixel"),
        rounded_ratio(brightness, n_pixels).alias("color_avg"),
    )
