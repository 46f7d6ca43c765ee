"""DuckDB reference queries for the ingest plans."""

from modelyard.plans.common_sql import PAGES_CTE, unpivot_measures

_PENDING_CTE = """
starts AS (
    SELECT station_id, max(obs_time) + INTERVAL 1 HOUR AS start FROM weather_obs GROUP BY ALL),
pending AS (
    SELECT station_id, start,
        unnest(generate_series(start::date, DATE '2021-10-02', INTERVAL 1 DAY))::date AS req_day
    FROM starts WHERE start <= TIMESTAMP '2021-10-02 23:00')"""

# Computes drift between `batch`, which the enclosing query must define, and the stored history.
_DRIFT_CTE = f"""
stored_values AS ({unpivot_measures("weather_obs")}),
batch_values AS ({unpivot_measures("batch")}),
extremes AS (
    SELECT station_id, measure, min(x) AS lo, max(x) AS hi FROM stored_values GROUP BY ALL),
bucket_counts AS (
    SELECT station_id, measure,
        CASE WHEN x < lo THEN -1 WHEN x > hi THEN 10 WHEN lo = hi THEN 0
            ELSE least(9, floor(10 * (x - lo) / (hi - lo))) END AS bucket,
        count(x) FILTER (NOT is_new) AS old_n, count(x) FILTER (is_new) AS new_n
    FROM (SELECT *, false AS is_new FROM stored_values UNION ALL SELECT *, true FROM batch_values)
    LEFT JOIN extremes USING (station_id, measure)
    WHERE station_id IN (SELECT station_id FROM batch) GROUP BY ALL),
side_sizes AS (
    SELECT station_id, measure, sum(old_n)::bigint AS n_history, sum(new_n)::bigint AS n_batch
    FROM bucket_counts GROUP BY ALL),
distances AS (
    SELECT station_id, measure, n_history, n_batch,
        max(abs(old_n / nullif(n_history, 0) - new_n / nullif(n_batch, 0))) AS distance
    FROM bucket_counts JOIN side_sizes USING (station_id, measure) GROUP BY ALL),
drifting AS (
    SELECT station_id, string_agg(measure, ',' ORDER BY measure) AS drifted_measures
    FROM distances WHERE distance > 0.5 GROUP BY ALL)"""

HIGH_WATER_MARKS = (
    "SELECT station_id, max(obs_time) AS mark FROM weather_obs GROUP BY ALL"
)

PENDING_DAYS = f"""WITH {_PENDING_CTE}
SELECT station_id, req_day, strftime(req_day, '%Y%m%d') AS start_dt,
    if(req_day = start::date, strftime(start, '%H'), '00') AS start_hh
FROM pending"""

FETCH_PENDING_PAGES = f"""WITH {_PENDING_CTE}, {PAGES_CTE}
SELECT station_id, req_day, page_id, status, body
FROM pending LEFT JOIN last_pages USING (station_id, req_day)"""

SUCCESSFUL_PREFIX = f"""WITH {PAGES_CTE}
SELECT station_id, req_day, page_id, readable,
    bool_and(readable) OVER (PARTITION BY station_id ORDER BY req_day) AS kept
FROM last_pages"""

FLATTEN_PAGES = f"WITH {PAGES_CTE} SELECT * EXCLUDE (req_day) FROM raw_items"

CONFORM_OBSERVATIONS = f"WITH {PAGES_CTE} SELECT * EXCLUDE (req_day) FROM typed_items"

APPEND_OBSERVATIONS = f"""WITH {PAGES_CTE},
appended AS (
    SELECT station_id, obs_time FROM sound_items
    EXCEPT SELECT station_id, obs_time FROM weather_obs),
stations AS (SELECT station_id FROM weather_obs UNION SELECT station_id FROM weather_pages)
SELECT station_id,
    (SELECT count(*) FROM weather_obs o WHERE o.station_id = s.station_id) AS rows_before,
    (SELECT count(*) FROM sound_items i WHERE i.station_id = s.station_id) AS rows_offered,
    (SELECT count(*) FROM appended a WHERE a.station_id = s.station_id) AS rows_appended,
    count(obs_time) AS rows_after, max(obs_time) AS mark
FROM stations s
LEFT JOIN (SELECT station_id, obs_time FROM weather_obs UNION ALL FROM appended) USING (station_id)
GROUP BY station_id"""

TIME_SLICE = """
SELECT station_id, obs_time, if(isfinite(tmp), tmp, NULL) AS tmp FROM weather_obs
QUALIFY obs_time > TIMESTAMP '2020-12-31 23:00'
    AND obs_time < max(obs_time) OVER (PARTITION BY station_id)"""

WEATHER_DRIFT = f"""WITH {PAGES_CTE}, batch AS (FROM new_items), {_DRIFT_CTE}
SELECT *, coalesce(distance > 0.01, false) AS drifted FROM distances"""

GATE_BATCH = f"""WITH {PAGES_CTE}, batch AS (FROM new_items), {_DRIFT_CTE}
SELECT page_id, item_pos, station_id, obs_time,
    if(drifted_measures IS NULL, 'accepted', 'quarantined') AS verdict, drifted_measures
FROM batch LEFT JOIN drifting USING (station_id)"""

WEATHER_INGEST_JOB = f"""WITH RECURSIVE {PAGES_CTE},
stations AS (
    SELECT station_id, mark, coalesce((mark + INTERVAL 1 HOUR)::date, min(req_day)) AS req_day
    FROM marks FULL JOIN weather_pages USING (station_id) GROUP BY station_id, mark),
walked AS (
    SELECT station_id, req_day, page_id
    FROM stations JOIN last_pages USING (station_id, req_day) WHERE readable
    UNION ALL
    SELECT p.station_id, p.req_day, p.page_id FROM walked w JOIN last_pages p
        ON p.station_id = w.station_id AND p.req_day = w.req_day + 1 AND readable),
failures AS (SELECT station_id, max(req_day) + 1 AS failed_day FROM walked GROUP BY ALL),
batch AS (
    FROM new_items JOIN failures USING (station_id) SEMI JOIN walked USING (page_id)
    WHERE obs_time < failed_day
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY req_day, item_pos) = 1),
{_DRIFT_CTE}
SELECT station_id, count(obs_time) AS batch_rows,
    CASE WHEN count(obs_time) = 0 THEN 'no_data' WHEN drifted_measures IS NULL THEN 'loaded'
        ELSE 'drifted' END AS outcome,
    if(outcome = 'loaded', max(obs_time), mark) AS new_mark
FROM stations LEFT JOIN batch USING (station_id) LEFT JOIN drifting USING (station_id)
GROUP BY station_id, mark, drifted_measures"""
