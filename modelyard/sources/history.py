"""Pre-aggregated weather history that lets incremental loads avoid a full history scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.drift import to_weighted_values, with_default_weight
from modelyard.schemas import MEASURE_COLUMNS, STATION_COLUMN
from modelyard.sources.warehouse import Warehouse

LOADS_PER_REFRESH = 16


def condensed_history(warehouse: Warehouse) -> DataFrame:
    """Return a weighted summary of history with the same watermarks and measure distributions.

    The result is the union of a snapshot in the output directory and the loads appended since it
    was written. Those loads are compacted into the snapshot every ``LOADS_PER_REFRESH`` loads.
    """
    history = warehouse.table("weather_obs")
    snapshot = warehouse.table("condensed_history")
    source_fingerprint, num_loads = warehouse.edition("weather_obs")
    tag_prefix = f"{source_fingerprint} less {history.withdrawn().version()}"
    snapshot_loads = num_loads - num_loads % LOADS_PER_REFRESH
    previous_loads = snapshot_loads - LOADS_PER_REFRESH
    if not snapshot.has(f"{tag_prefix} {snapshot_loads}"):
        if snapshot.has(f"{tag_prefix} {previous_loads}"):
            df = snapshot.read().unionByName(
                with_default_weight(history.appended(previous_loads, snapshot_loads))
            )
        else:
            df = warehouse.source("weather_obs").unionByName(
                history.appended(0, snapshot_loads)
            )
        refreshed_df = to_weighted_values(
            df, [STATION_COLUMN], MEASURE_COLUMNS, obs_time=F.max("obs_time")
        )
        snapshot.replace(refreshed_df, f"{tag_prefix} {snapshot_loads}")
    return snapshot.read().unionByName(
        with_default_weight(history.appended(snapshot_loads, num_loads))
    )
