"""Column expressions for arrays of logits and pixels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName, as_column

# Maximum pixel value, and the mean and std that classifiers assume for pixels scaled to [0, 1].
PIXEL_MAX = 255
PIXEL_MEAN = 0.1307
PIXEL_STD = 0.3081

# Weight of the class probabilities relative to the hidden activations in similarity features.
PROBABILITY_WEIGHT = 10


def has_null(values: ColumnOrName) -> Column:
    """Return true if any element is null."""
    return F.exists(values, lambda value: value.isNull())


def argmax(values: ColumnOrName) -> Column:
    """Return the 0-based index of the largest element, taking the first on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def softmax(logits: ColumnOrName, scale: float = 1.0) -> Column:
    """Compute numerically stable class probabilities that sum to ``scale``."""
    max_logit = F.array_max(logits)
    return F.aggregate(
        logits,
        F.lit(0.0),
        lambda acc, x: acc + F.exp(x - max_logit),
        lambda sum_exp: F.transform(
            logits, lambda x: F.exp(x - max_logit) / sum_exp * scale
        ),
    )


def percentages(logits: ColumnOrName) -> Column:
    """Return class probabilities as percentages rounded to two decimals."""
    return F.transform(
        softmax(logits, 100.0), lambda percent: F.rint(percent * 100) / 100
    )


def cross_entropy(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute the negative log probability of the true class, avoiding overflow on large logits."""
    max_logit = F.array_max(logits)
    sum_exp = F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit))
    return F.log(sum_exp) + (max_logit - F.get(logits, as_column(label)))


def similarity_features(hidden: ColumnOrName, logits: ColumnOrName) -> Column:
    """Concatenate hidden activations and weighted probabilities into an image similarity vector."""
    return F.concat(hidden, softmax(logits, PROBABILITY_WEIGHT))


def normalize_pixels(pixels: ColumnOrName) -> Column:
    """Standardize pixels to the scale that classifiers are trained on."""
    return F.transform(
        pixels, lambda pixel: (pixel / PIXEL_MAX - PIXEL_MEAN) / PIXEL_STD
    )


def pixel_sum(pixels: ColumnOrName) -> Column:
    """Return the exact sum of an image's pixel values as a bigint."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(pixels, zero, lambda acc, pixel: acc + pixel.cast("bigint"))


def to_byte(number: Column) -> Column:
    """Truncate a finite number toward zero and wrap it into the range 0 to 255."""
    return F.pmod((number % (PIXEL_MAX + 1)).cast("int"), F.lit(PIXEL_MAX + 1))


def reshape(values: Column, n_rows: int, n_cols: int) -> Column:
    """Reshape a flat array into ``n_rows`` arrays of ``n_cols`` elements, in row-major order."""
    starts = F.sequence(F.lit(1), F.lit(n_rows * n_cols), F.lit(n_cols))
    nested = F.transform(starts, lambda start: F.slice(values, start, n_cols))
    return F.when(values.isNotNull(), nested)
