"""Read and publish versioned image datasets registered in the ``data_info`` catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.runtime import create_local_df, materialize, materialize_with_metrics
from modelyard.schemas import SOURCE_SCHEMAS
from modelyard.sources import images
from modelyard.sources.warehouse import Warehouse

DATA_VERSION = 3
SPLITS = ("train", "valid")

_SPLIT_KEY_COLUMNS = ("exp_name", "data_version", "split")


def _format_version_tag(experiment: str, data_version: int) -> str:
    return f"{experiment} version {data_version}"


def _read_catalog_entries(
    warehouse: Warehouse, experiment: str, data_version: int
) -> DataFrame:
    version_filter = (F.col("exp_name") == experiment) & (
        F.col("data_version") == data_version
    )
    return warehouse.read("data_info").where(version_filter)


def get_version_fingerprint(
    warehouse: Warehouse, experiment: str, data_version: int
) -> tuple:
    """Return a fingerprint that changes with ``digit_lines`` or the version's catalog entries.

    Versions published by this module are immutable, so their fingerprint is empty.
    """
    if warehouse.table("data_info").has(_format_version_tag(experiment, data_version)):
        return ()
    checksum_expr = F.struct(F.count("*"), F.bit_xor(F.xxhash64("file_path", "split")))
    (catalog_checksum,) = (
        _read_catalog_entries(warehouse, experiment, data_version)
        .agg(checksum_expr)
        .first()
    )
    return *warehouse.edition("digit_lines"), *catalog_checksum


def read_version_lines(
    warehouse: Warehouse,
    experiment: str,
    data_version: int,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Return the parsed lines of a data version's files, with their ``split``.

    Versions published by this module are read from their own partitions, which are already
    parsed and exclude the quarantined malformed lines.
    """
    version_filter = (
        (F.col("exp_name") == experiment)
        & (F.col("data_version") == data_version)
        & F.col("split").isin(list(splits))
    )
    catalog = warehouse.table("data_info")
    if catalog.has(_format_version_tag(experiment, data_version)):
        null_error_columns = dict.fromkeys(
            ["csv_line", "error"], F.lit(None).cast("string")
        )
        return (
            warehouse.read("dataset_images")
            .where(version_filter)
            .withColumns(null_error_columns)
        )
    entries_df = catalog.read().where(version_filter).select("file_path", "split")
    return images.parse_cataloged_lines(warehouse.read("digit_lines"), entries_df)


def version_images(
    warehouse: Warehouse,
    experiment: str,
    data_version: int,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Return the valid images of a data version as ``(line_id, split, label, pixels)``."""
    valid_df = images.filter_valid_images(
        read_version_lines(warehouse, experiment, data_version, splits)
    )
    return valid_df.select("line_id", "split", "label", "pixels")


def read_images_by_id(
    warehouse: Warehouse, experiment: str, data_version: int, line_ids_df: DataFrame
) -> DataFrame:
    """Look up images of a data version by ``line_id``, parsing only the requested lines."""
    if warehouse.table("data_info").has(_format_version_tag(experiment, data_version)):
        return version_images(warehouse, experiment, data_version).join(
            line_ids_df, "line_id", "semi"
        )
    return images.parse_lines(
        warehouse.read("digit_lines").join(line_ids_df, "line_id", "semi")
    )


def quarantine_malformed(warehouse: Warehouse, parsed_df: DataFrame) -> None:
    """Idempotently append malformed lines to the quarantine table with their raw text and reason."""
    quarantine = warehouse.table("quarantined_lines")
    quarantine.append_absent(
        images.filter_malformed_lines(parsed_df), ["line_id", "file_path"]
    )


def _publish(
    warehouse: Warehouse,
    parsed_df: DataFrame,
    entries_df: DataFrame,
    experiment: str,
    data_version: int,
) -> None:
    """Write a version's parsed lines, updating the catalog last so it never lists incomplete data."""
    parsed_df = materialize(parsed_df)
    images_table = warehouse.table("dataset_images")
    new_images_df = images_table.absent(
        images.filter_valid_images(parsed_df), ["line_id", *_SPLIT_KEY_COLUMNS]
    )
    images_table.append(new_images_df, partition_by=_SPLIT_KEY_COLUMNS)
    quarantine_malformed(warehouse, parsed_df)
    warehouse.table("data_info").append(
        entries_df, _format_version_tag(experiment, data_version)
    )


def publish_csv(
    warehouse: Warehouse, experiment: str, origin: str, train_path: str, valid_path: str
) -> int:
    """Publish two CSV files or directories as the experiment's next version and return its number.

    Publishing the same two paths again returns the existing version. A path cannot belong to
    two versions, so new data must use new paths.
    """
    split_by_path = {train_path: "train", valid_path: "valid"}
    catalog_df = warehouse.read("data_info")
    existing = catalog_df.where(
        F.col("file_path").isin(train_path, valid_path)
    ).collect()
    matching = [
        e
        for e in existing
        if (e.exp_name, e.split) == (experiment, split_by_path[e.file_path])
    ]
    if len(matching) == 2 and matching[0].data_version == matching[1].data_version:
        return matching[0].data_version
    if existing or train_path == valid_path:
        raise ValueError(
            f"{train_path} and {valid_path} must be two locations that no other version uses"
        )

    max_version = (
        catalog_df.where(F.col("exp_name") == experiment)
        .agg(F.max("data_version"))
        .first()[0]
    )
    version_info = {
        "exp_name": experiment,
        "data_version": (max_version or 0) + 1,
        "data_from": origin,
    }
    rows = (
        {"file_path": path, "split": split} | version_info
        for path, split in split_by_path.items()
    )
    lines_df = images.read_csv_lines(
        warehouse.spark, train_path, valid_path
    ).withColumns(
        {name: F.lit(value) for name, value in version_info.items()}
        | {"split": F.when(F.col("location") == train_path, "train").otherwise("valid")}
    )
    entries_df = create_local_df(warehouse.spark, rows, SOURCE_SCHEMAS["data_info"])
    _publish(
        warehouse,
        images.parse_lines(lines_df),
        entries_df,
        experiment,
        version_info["data_version"],
    )
    return version_info["data_version"]


def publish_uploads(warehouse: Warehouse, experiment: str, origin: str) -> DataFrame:
    """Publish uncataloged files as the experiment's next version and return their catalog entries."""
    catalog_df = warehouse.read("data_info")
    lines_df = warehouse.read("digit_lines")
    max_version = (
        catalog_df.where(F.col("exp_name") == experiment)
        .agg(F.max("data_version"))
        .scalar()
    )
    entry_columns = {
        "exp_name": F.lit(experiment),
        "data_version": F.coalesce(max_version, F.lit(0)) + 1,
        "data_from": F.lit(origin),
        "split": F.when(F.col("file_path").endswith("valid.csv"), "valid").otherwise(
            "train"
        ),
    }
    new_files_df = (
        lines_df.select("file_path")
        .distinct()
        .join(catalog_df, "file_path", "left_anti")
    )
    entries_df, metrics = materialize_with_metrics(
        new_files_df.withColumns(entry_columns), version=F.max("data_version")
    )
    if metrics["version"] is not None:
        _publish(
            warehouse,
            images.parse_cataloged_lines(lines_df, entries_df),
            entries_df,
            experiment,
            metrics["version"],
        )
    return entries_df
