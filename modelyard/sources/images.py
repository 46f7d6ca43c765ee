"""Parse labelled digit images from CSV lines: a label (0-9) followed by 784 pixels (0-255)."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.expressions import with_struct_fields
from modelyard.functions.vectors import PIXEL_MAX
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import with_ordinal
from modelyard.runtime import ensure_min_partitions
from modelyard.schemas import IMAGE_SCHEMA, IMAGE_PIXELS

MAX_FILTERED_FILES = 256

_HEADER_START = "label,"
_LABEL = r"\A0{0,2}[0-9],"
_CELLS = r"\A[0-9]{1,3}+(?:,[0-9]{1,3}+)*+\z"
_DIGITS_AND_COMMAS = r"\A[0-9,]++\z"


def read_csv_lines(spark: SparkSession, *locations: str) -> DataFrame:
    """Read raw lines from CSV files or directories, with a sequential ``line_id`` and ``location``."""
    location_dfs = (
        spark.read.text(location, recursiveFileLookup=True).select(
            F.lit(location).alias("location"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("csv_line"),
        )
        for location in locations
    )
    order_by = ["location", "file_path", "split_start", "position"]
    numbered_df = with_ordinal(
        functools.reduce(DataFrame.union, location_dfs), [], order_by, "line_id"
    )
    return numbered_df.select("line_id", "file_path", "csv_line", "location")


def _parse_int_fields(line: Column) -> Column:
    """Parse a line of small, unsigned, comma-separated integers; return null for any other line.

    ``from_json`` is twice as fast as ``split``, which is only the fallback for leading zeros.
    """
    json_array = F.concat(F.lit("["), line, F.lit("]"))
    return F.coalesce(
        F.when(
            line.rlike(_DIGITS_AND_COMMAS), F.from_json(json_array, "array<smallint>")
        ),
        F.when(line.rlike(_CELLS), F.split(line, ",").try_cast("array<smallint>")),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-header lines into ``label`` and ``pixels``, or keep the raw text with an ``error``."""
    line, cells = F.col("csv_line"), F.col("cells")
    data_df = lines_df.where(line.isNull() | ~line.startswith(_HEADER_START))
    num_fields = F.coalesce(F.array_size(cells), F.regexp_count(line, F.lit(",")) + 1)
    error = (
        F.when(line.isNull() | (line == ""), "empty")
        .when(num_fields != IMAGE_PIXELS + 1, "bad_width")
        .when(~line.rlike(_LABEL), "bad_label")
        .when(cells.isNull() | (F.array_max(cells) > PIXEL_MAX), "bad_pixel")
    )
    validated_df = with_struct_fields(
        with_struct_fields(data_df, F.struct(_parse_int_fields(line).alias("cells"))),
        F.struct(error.alias("error")),
    )
    image = F.struct(F.get(cells, 0), F.slice(cells, 2, IMAGE_PIXELS)).cast(
        f"struct<{IMAGE_SCHEMA}>"
    )
    is_valid = F.col("error").isNull()
    output_columns = {
        "image": F.when(is_valid, image),
        "csv_line": F.when(~is_valid, line),
    }
    return validated_df.withColumns(output_columns).select(
        *lines_df.columns, "image.*", "error"
    )


def filter_valid_images(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully as images."""
    return parsed_df.where(F.col("error").isNull()).drop("csv_line", "error")


def filter_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text and a ``reason``."""
    malformed_df = parsed_df.where(F.col("error").isNotNull())
    return malformed_df.select(
        "line_id", "file_path", "csv_line", F.col("error").alias("reason")
    )


def parse_all_images(lines_df: DataFrame) -> DataFrame:
    """Parse the lines of all files and return the valid images."""
    return filter_valid_images(parse_lines(ensure_min_partitions(lines_df)))


def parse_cataloged_lines(lines_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Parse the lines of the files in the catalog ``entries`` and add the entries' columns.

    A short file list is pushed down as a filter so the scan skips lines from other files.
    """
    collected_entries = entries.limit(MAX_FILTERED_FILES + 1).toArrow()
    if len(collected_entries) > MAX_FILTERED_FILES:
        return parse_lines(
            join_lookup(
                ensure_min_partitions(lines_df), entries, ["file_path"], "inner"
            )
        )
    filtered_df = lines_df.where(
        F.col("file_path").isin(collected_entries["file_path"].to_pylist())
    )
    lookup_df = lines_df.sparkSession.createDataFrame(collected_entries, entries.schema)
    return parse_lines(
        ensure_min_partitions(filtered_df).join(F.broadcast(lookup_df), "file_path")
    )
