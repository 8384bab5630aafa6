"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes one job's result over the raw tables registered as views under
their own names (traffic_messages, bucket_log, monitor_links, model_versions,
forecast_requests), with the session time zone set to UTC. The tests run them next to
the Spark plans and compare the rows. They are written for clarity, not speed.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared building blocks

_SLOTS = 15
_FILL = "60.0"

DECODED = r"""
records AS (
  SELECT DISTINCT msg_partition, msg_offset, arrival_ts, value FROM traffic_messages
),
typed AS (
  SELECT *,
    CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
         THEN 1 ELSE 0 END AS is_object
  FROM records
),
fields AS (
  SELECT *,
    CASE WHEN is_object = 1 THEN json_type(value, '$.monitor_id') END AS id_type,
    CASE WHEN is_object = 1 THEN json_type(value, '$.speed') END AS speed_type,
    CASE WHEN is_object = 1 THEN json_extract_string(value, '$.monitor_id') END AS raw_id,
    CASE WHEN is_object = 1 THEN regexp_replace(json_extract_string(value, '$.speed'),
                                                '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS speed_text
  FROM typed
),
decoded AS (
  SELECT *,
    CASE
      WHEN speed_type = 'VARCHAR' AND regexp_full_match(speed_text, '[0-9]+')
        THEN TRY_CAST(speed_text AS INTEGER)
      WHEN speed_type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(speed_text AS BIGINT) BETWEEN 0 AND 2147483647
        THEN TRY_CAST(speed_text AS INTEGER)
    END AS speed_value
  FROM fields
),
classified AS (
  SELECT msg_partition, msg_offset, arrival_ts, value, raw_id AS monitor_id, speed_value AS speed,
    CASE
      WHEN is_object = 0 THEN 'malformed'
      WHEN id_type IS DISTINCT FROM 'VARCHAR' THEN 'missing_id'
      WHEN speed_type IS NULL OR speed_type = 'NULL' THEN 'missing_speed'
      WHEN speed_value IS NULL THEN 'bad_speed'
    END AS reason
  FROM decoded
),
readings AS (
  SELECT msg_partition, msg_offset, monitor_id, speed, arrival_ts AS ts FROM classified WHERE reason IS NULL
)"""

FEED_BUCKETS = DECODED + r""",
feed_buckets AS (
  SELECT monitor_id, date_trunc('minute', ts) AS bucket_start,
         CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count
  FROM readings GROUP BY ALL
)"""

LEGACY = r"""
latest AS (
  SELECT * FROM bucket_log
  QUALIFY row_number() OVER (PARTITION BY key, field ORDER BY written_at DESC, write_seq DESC) = 1
),
checked AS (
  SELECT *,
    (regexp_full_match(key, '[0-9]{8}_[\s\S]+')
      AND TRY_STRPTIME(substr(key, 1, 8), '%Y%m%d') IS NOT NULL
      AND strftime(TRY_STRPTIME(substr(key, 1, 8), '%Y%m%d'), '%Y%m%d') = substr(key, 1, 8)) AS key_ok,
    (regexp_full_match(field, '[0-9]{4}') AND TRY_CAST(substr(field, 1, 2) AS INTEGER) <= 23
      AND TRY_CAST(substr(field, 3, 2) AS INTEGER) <= 59) AS field_ok,
    (regexp_full_match(value, '[0-9]+_[0-9]+')
      AND TRY_CAST(split_part(value, '_', 1) AS BIGINT) IS NOT NULL
      AND TRY_CAST(split_part(value, '_', 2) AS BIGINT) IS NOT NULL) AS value_ok
  FROM latest
),
judged AS (
  SELECT *,
    CASE WHEN NOT key_ok THEN 'bad_key' WHEN NOT field_ok THEN 'bad_field'
         WHEN NOT value_ok THEN 'bad_value'
         WHEN TRY_CAST(split_part(value, '_', 2) AS BIGINT) = 0 THEN 'empty_bucket' END AS reason
  FROM checked
),
legacy AS (
  SELECT substr(key, 10) AS monitor_id,
         CAST(strptime(substr(key, 1, 8) || field, '%Y%m%d%H%M') AS TIMESTAMPTZ) AS bucket_start,
         CAST(split_part(value, '_', 1) AS BIGINT) AS speed_sum,
         CAST(split_part(value, '_', 2) AS BIGINT) AS vehicle_count
  FROM judged WHERE reason IS NULL
)"""

HISTORY = FEED_BUCKETS + "," + LEGACY + r""",
history AS (
  SELECT coalesce(f.monitor_id, l.monitor_id) AS monitor_id,
         coalesce(f.bucket_start, l.bucket_start) AS bucket_start,
         CASE WHEN f.monitor_id IS NOT NULL THEN f.speed_sum ELSE l.speed_sum END AS speed_sum,
         CASE WHEN f.monitor_id IS NOT NULL THEN f.vehicle_count ELSE l.vehicle_count END AS vehicle_count
  FROM feed_buckets f FULL OUTER JOIN legacy l
    ON f.monitor_id = l.monitor_id AND f.bucket_start = l.bucket_start
),
classed AS (
  SELECT *, speed_sum::DOUBLE / vehicle_count AS mean_speed,
         CAST(least(floor(speed_sum::DOUBLE / vehicle_count / 10), 6) AS INTEGER) AS speed_class
  FROM history
)"""


def _features_list(col: str = "mean") -> str:
    items = [f"coalesce(max({col}) FILTER (WHERE slot = {j}), {_FILL})" for j in range(_SLOTS)]
    return "[" + ", ".join(items) + "]"


EXAMPLES = HISTORY + r""",
targets AS (SELECT DISTINCT target_id FROM monitor_links),
labels AS (
  SELECT c.monitor_id AS target_id, c.bucket_start, c.speed_class AS label
  FROM classed c JOIN targets t ON c.monitor_id = t.target_id
),
slot_rows AS (
  SELECT lab.target_id, lab.bucket_start, (3 - k) * 5 + l.position AS slot, c.mean_speed AS mean
  FROM labels lab
  JOIN monitor_links l ON l.target_id = lab.target_id
  JOIN (VALUES (1), (2), (3)) lags(k) ON TRUE
  JOIN classed c ON c.monitor_id = l.neighbor_id AND c.bucket_start = lab.bucket_start - k * INTERVAL 1 MINUTE
),
examples AS (
  SELECT lab.target_id, lab.bucket_start, """ + _features_list() + r""" AS features, lab.label,
         count(s.slot) AS observed
  FROM labels lab LEFT JOIN slot_rows s ON s.target_id = lab.target_id AND s.bucket_start = lab.bucket_start
  GROUP BY lab.target_id, lab.bucket_start, lab.label
)"""

SPLIT_FLAG = ("(CAST(('0x' || substr(md5('11|' || target_id || '|' || CAST(epoch(bucket_start) AS BIGINT)), 1, 8))"
              " AS UBIGINT) % 100) < 60")

LATEST = r"""
latest_models AS (
  SELECT * FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY version DESC) = 1
)"""

REQUESTS = r"""
trimmed_requests AS (
  SELECT *, regexp_replace(requested_minute, '^\s+|\s+$', '', 'g') AS t FROM forecast_requests
),
parsed_requests AS (
  SELECT request_id, target_id, requested_minute, submitted_at,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
              AND TRY_STRPTIME(substr(t, 1, 10), '%Y-%m-%d') IS NOT NULL
              AND strftime(TRY_STRPTIME(substr(t, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(t, 1, 10)
              AND CAST(substr(t, 12, 2) AS INTEGER) <= 23 AND CAST(substr(t, 15, 2) AS INTEGER) <= 59
         THEN CAST(strptime(t, '%Y-%m-%d %H:%M') AS TIMESTAMPTZ) END AS bucket_start
  FROM trimmed_requests
)"""


def _model_features(points: str, id_col: str) -> str:
    """Features of ``points(<id_col>, bucket_start, neighbors)`` from ``classed``."""
    return rf"""
point_lists AS (
  SELECT p.{id_col}, p.bucket_start, u.position - 1 AS position, u.neighbor_id
  FROM {points} p, unnest(p.neighbors) WITH ORDINALITY AS u(neighbor_id, position)
),
point_slots AS (
  SELECT pl.{id_col}, (3 - k) * 5 + pl.position AS slot, c.mean_speed AS mean
  FROM point_lists pl
  JOIN (VALUES (1), (2), (3)) lags(k) ON TRUE
  JOIN classed c ON c.monitor_id = pl.neighbor_id AND c.bucket_start = pl.bucket_start - k * INTERVAL 1 MINUTE
),
point_features AS (
  SELECT p.{id_col}, {_features_list()} AS features
  FROM {points} p LEFT JOIN point_slots s ON s.{id_col} = p.{id_col}
  GROUP BY p.{id_col}
)"""


_SCORE = ("list_position(z, list_max(z)) - 1")
_Z = "list_transform(weights, lambda r: list_dot_product(r, features))"

# ---------------------------------------------------------------- feed

PARSE_MESSAGES = "WITH " + DECODED + " SELECT msg_partition, msg_offset, monitor_id, speed, ts FROM readings"

REJECT_MESSAGES = ("WITH " + DECODED +
                   " SELECT msg_partition, msg_offset, value, reason FROM classified WHERE reason IS NOT NULL")

MINUTE_BUCKETS = "WITH " + FEED_BUCKETS + " SELECT * FROM feed_buckets"

ENCODE_READINGS = ("WITH " + DECODED + r""" SELECT msg_partition, msg_offset,
  '{"monitor_id":' || to_json(monitor_id) || ',"speed":"' || lpad(CAST(speed AS VARCHAR), 3, '0') || '"}' AS value,
  ts AS arrival_ts FROM readings""")

REDELIVERY_REPORT = r"""
SELECT msg_partition, sum(n) AS records, count(*) AS distinct_offsets, sum(n) - count(*) AS redelivered,
       count(*) FILTER (WHERE n > 1) AS redelivered_offsets
FROM (SELECT msg_partition, msg_offset, count(*) AS n FROM traffic_messages GROUP BY ALL) GROUP BY msg_partition"""

LATE_RECORDS_REPORT = r"""
WITH records AS (SELECT DISTINCT msg_partition, msg_offset, arrival_ts FROM traffic_messages),
prior AS (
  SELECT *, max(arrival_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM records
),
late AS (
  SELECT msg_partition,
         greatest(coalesce((epoch_us(before) - epoch_us(arrival_ts)) / 1e6, 0), 0) AS lateness FROM prior
)
SELECT msg_partition, count(*) AS records, count(*) FILTER (WHERE lateness > 120) AS late_records,
       max(lateness)::DOUBLE AS max_lateness_seconds
FROM late GROUP BY msg_partition"""

RETRY_CANDIDATES = r"""
WITH records AS (SELECT DISTINCT msg_partition, msg_offset, arrival_ts, value FROM traffic_messages
                 WHERE value IS NOT NULL)
SELECT value, arrival_ts, count(*) AS copies,
       arg_min(msg_partition, (msg_partition, msg_offset)) AS first_partition,
       arg_min(msg_offset, (msg_partition, msg_offset)) AS first_offset
FROM records GROUP BY value, arrival_ts HAVING count(*) >= 2"""

INGEST_QUALITY_DAILY = "WITH " + DECODED + r"""
SELECT CAST(arrival_ts AS DATE) AS day, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS valid,
  count(*) FILTER (WHERE reason = 'malformed') AS malformed,
  count(*) FILTER (WHERE reason = 'missing_id') AS missing_id,
  count(*) FILTER (WHERE reason = 'missing_speed') AS missing_speed,
  count(*) FILTER (WHERE reason = 'bad_speed') AS bad_speed
FROM classified GROUP BY ALL"""

IRREGULAR_MONITOR_IDS = ("WITH " + DECODED + " SELECT monitor_id, count(*) AS readings FROM readings"
                         " WHERE NOT regexp_full_match(monitor_id, '[0-9]{4,}') GROUP BY ALL")

_ACTIVITY = DECODED + r""",
activity AS (
  SELECT monitor_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
         count(DISTINCT date_trunc('minute', ts)) AS active_minutes
  FROM readings GROUP BY ALL
)"""

MONITOR_ACTIVITY = ("WITH " + _ACTIVITY +
                    " SELECT *, readings / sum(readings) OVER () AS share FROM activity")

BUSIEST_MONITORS = ("WITH " + _ACTIVITY + r"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY readings DESC, monitor_id) AS INTEGER) AS rank, monitor_id, readings,
         readings / sum(readings) OVER () AS share FROM activity)
WHERE rank <= 20""")

SPEED_BAND_HISTOGRAM = ("WITH " + DECODED + " SELECT monitor_id, CAST(floor(speed / 10) * 10 AS INTEGER) AS band_start,"
                        " count(*) AS readings FROM readings GROUP BY ALL")

EXACT_SPEED_PERCENTILES_DAILY = "WITH " + DECODED + r""",
g AS (SELECT monitor_id, CAST(ts AS DATE) AS day, speed FROM readings),
counted AS (
  SELECT monitor_id, day, speed, count(*) AS n FROM g GROUP BY ALL
),
cum AS (
  SELECT *, sum(n) OVER (PARTITION BY monitor_id, day ORDER BY speed) AS c,
         sum(n) OVER (PARTITION BY monitor_id, day) AS total FROM counted
)
SELECT monitor_id, day, CAST(max(total) AS BIGINT) AS readings,
  CAST(min(speed) FILTER (WHERE c >= ceil(total * 50 / 100)) AS INTEGER) AS p50_speed,
  CAST(min(speed) FILTER (WHERE c >= (total * 85 + 99) // 100) AS INTEGER) AS p85_speed
FROM cum GROUP BY monitor_id, day"""

STALE_MONITORS = "WITH " + DECODED + r""",
monitors AS (
  SELECT monitor_id, bool_or(is_target) AS is_target FROM (
    SELECT target_id AS monitor_id, TRUE AS is_target FROM monitor_links
    UNION ALL SELECT neighbor_id, FALSE FROM monitor_links) GROUP BY monitor_id
),
last_seen AS (SELECT monitor_id, max(ts) AS last_ts FROM readings GROUP BY ALL)
SELECT m.monitor_id, l.last_ts, m.is_target FROM monitors m LEFT JOIN last_seen l USING (monitor_id)
WHERE l.last_ts IS NULL OR l.last_ts < TIMESTAMPTZ '2026-03-05 23:30:00+00'"""

# ---------------------------------------------------------------- older store and history

LEGACY_IMPORT = "WITH " + LEGACY + " SELECT * FROM legacy"

LEGACY_REJECTS = ("WITH " + LEGACY +
                  " SELECT write_seq, key, field, value, written_at, reason FROM judged WHERE reason IS NOT NULL")

BUCKET_HISTORY = "WITH " + HISTORY + " SELECT monitor_id, bucket_start, speed_sum, vehicle_count FROM history"

KV_EXPORT = ("WITH " + HISTORY + " SELECT strftime(bucket_start, '%Y%m%d') || '_' || monitor_id AS key,"
             " strftime(bucket_start, '%H%M') AS field, speed_sum || '_' || vehicle_count AS value FROM history")

HISTORY_SCAN = ("WITH " + HISTORY + r""" SELECT monitor_id, bucket_start, speed_sum, vehicle_count FROM history
WHERE bucket_start >= TIMESTAMPTZ '2026-03-05 06:00:00+00' AND bucket_start < TIMESTAMPTZ '2026-03-05 09:00:00+00'
  AND monitor_id IN (SELECT neighbor_id FROM monitor_links)""")

_STATUS = "CASE WHEN speed_class >= 3 THEN 'free_flowing' ELSE 'congested' END"

MEAN_SPEED_CLASS = ("WITH " + HISTORY + " SELECT monitor_id, bucket_start, mean_speed, speed_class, "
                    + _STATUS + " AS status FROM classed")

HOURLY_CONGESTION = "WITH " + HISTORY + r""",
hourly AS (
  SELECT monitor_id, date_trunc('hour', bucket_start) AS hour_start, CAST(sum(speed_sum) AS BIGINT) AS speed_sum,
         CAST(sum(vehicle_count) AS BIGINT) AS vehicle_count FROM history GROUP BY ALL
),
m AS (SELECT *, speed_sum::DOUBLE / vehicle_count AS mean_speed,
             CAST(least(floor(speed_sum::DOUBLE / vehicle_count / 10), 6) AS INTEGER) AS speed_class FROM hourly)
SELECT *, """ + _STATUS + " AS status FROM m"

BUCKET_ROLLUP_15MIN = "WITH " + HISTORY + r"""
SELECT monitor_id, time_bucket(INTERVAL 15 MINUTE, bucket_start) AS window_start, count(*) AS minutes,
       CAST(sum(speed_sum) AS BIGINT) AS speed_sum, CAST(sum(vehicle_count) AS BIGINT) AS vehicle_count,
       sum(speed_sum)::DOUBLE / sum(vehicle_count) AS mean_speed
FROM history GROUP BY ALL"""

_DAILY = HISTORY + r""",
daily AS (
  SELECT monitor_id, CAST(bucket_start AS DATE) AS day, count(*) AS minutes,
         CAST(sum(vehicle_count) AS BIGINT) AS vehicles, sum(speed_sum)::DOUBLE / sum(vehicle_count) AS mean_speed,
         count(*) FILTER (WHERE speed_class < 3) AS congested_minutes
  FROM classed GROUP BY ALL
)"""

DAILY_MONITOR_SUMMARY = ("WITH " + _DAILY +
                         " SELECT *, congested_minutes / minutes AS congested_share FROM daily")

TOP_CONGESTED_MONITORS_DAILY = "WITH " + _DAILY + r"""
SELECT * FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY congested_minutes DESC, monitor_id) AS INTEGER)
         AS rank, monitor_id, congested_minutes FROM daily)
WHERE rank <= 10"""

HOUR_OF_DAY_PROFILE = "WITH " + HISTORY + r"""
SELECT monitor_id, CAST(hour(bucket_start) AS INTEGER) AS hour_of_day, count(*) AS minutes,
       sum(speed_sum)::DOUBLE / sum(vehicle_count) AS mean_speed,
       count(*) FILTER (WHERE speed_class < 3) / count(*) AS congested_share
FROM classed GROUP BY ALL"""

SPEED_ANOMALIES = "WITH " + HISTORY + r""",
base AS (
  SELECT monitor_id, hour(bucket_start) AS hod, avg(mean_speed) AS baseline_mean,
         stddev_pop(mean_speed) AS baseline_std FROM classed GROUP BY ALL
),
z AS (
  SELECT c.monitor_id, c.bucket_start, c.mean_speed, b.baseline_mean, b.baseline_std,
         (c.mean_speed - b.baseline_mean) / b.baseline_std AS z
  FROM classed c JOIN base b ON b.monitor_id = c.monitor_id AND b.hod = hour(c.bucket_start)
  WHERE b.baseline_std > 0
)
SELECT * FROM z WHERE abs(z) > 3"""

NETWORK_CONGESTION_BY_MINUTE = "WITH " + HISTORY + r"""
SELECT bucket_start, count(*) AS monitors, count(*) FILTER (WHERE speed_class < 3) AS congested,
       count(*) FILTER (WHERE speed_class < 3) / count(*) AS congested_share
FROM classed GROUP BY ALL"""

CLASS_TRANSITIONS = "WITH " + HISTORY + r"""
SELECT a.monitor_id, a.speed_class AS from_class, b.speed_class AS to_class, count(*) AS transitions
FROM classed a JOIN classed b ON a.monitor_id = b.monitor_id AND b.bucket_start = a.bucket_start + INTERVAL 1 MINUTE
GROUP BY ALL"""

ROLLING_MEAN_SPEED = "WITH " + HISTORY + r"""
SELECT a.monitor_id, a.bucket_start, count(*) AS minutes5, CAST(sum(b.vehicle_count) AS BIGINT) AS vehicles5,
       sum(b.speed_sum)::DOUBLE / sum(b.vehicle_count) AS mean5
FROM history a JOIN history b ON a.monitor_id = b.monitor_id
  AND b.bucket_start BETWEEN a.bucket_start - INTERVAL 4 MINUTE AND a.bucket_start
GROUP BY a.monitor_id, a.bucket_start"""

MONITOR_GAPS = "WITH " + HISTORY + r""",
ordered AS (
  SELECT monitor_id, bucket_start,
         lag(bucket_start) OVER (PARTITION BY monitor_id ORDER BY bucket_start) AS prev FROM history
)
SELECT monitor_id, prev + INTERVAL 1 MINUTE AS gap_start, bucket_start AS gap_end,
       CAST((epoch(bucket_start) - epoch(prev)) / 60 - 1 AS BIGINT) AS missing_minutes
FROM ordered WHERE epoch(bucket_start) - epoch(prev) > 300"""

_EPISODES = HISTORY + r""",
cong AS (SELECT monitor_id, bucket_start, mean_speed FROM classed WHERE speed_class < 3),
runs AS (
  SELECT *, bucket_start - CAST(row_number() OVER (PARTITION BY monitor_id ORDER BY bucket_start) AS INTEGER)
                           * INTERVAL 1 MINUTE AS grp
  FROM cong
),
episodes AS (
  SELECT monitor_id, min(bucket_start) AS start_minute, max(bucket_start) + INTERVAL 1 MINUTE AS end_minute,
         count(*) AS minutes, min(mean_speed) AS min_mean_speed
  FROM runs GROUP BY monitor_id, grp
)"""

CONGESTION_EPISODES = "WITH " + _EPISODES + " SELECT * FROM episodes"

DAILY_EPISODE_SUMMARY = "WITH " + _EPISODES + r"""
SELECT monitor_id, CAST(start_minute AS DATE) AS day, count(*) AS episodes,
       CAST(sum(minutes) AS BIGINT) AS congested_minutes, max(minutes) AS longest_minutes
FROM episodes GROUP BY ALL"""

JAM_WAVES = "WITH RECURSIVE " + _EPISODES + r""",
known AS MATERIALIZED (SELECT monitor_id, start_minute, end_minute FROM episodes),
related AS (
  SELECT target_id AS a, neighbor_id AS b FROM monitor_links WHERE target_id <> neighbor_id
  UNION SELECT neighbor_id, target_id FROM monitor_links WHERE target_id <> neighbor_id
),
sources AS MATERIALIZED (
  SELECT e.monitor_id, e.start_minute, s.monitor_id AS source_id, s.start_minute AS source_minute
  FROM known e JOIN related r ON r.a = e.monitor_id
  JOIN known s ON s.monitor_id = r.b AND s.start_minute < e.start_minute
              AND s.start_minute >= e.start_minute - INTERVAL 3 MINUTE
  QUALIFY row_number() OVER (PARTITION BY e.monitor_id, e.start_minute ORDER BY s.start_minute DESC, s.monitor_id) = 1
),
led AS (
  SELECT monitor_id AS origin_id, start_minute AS origin_minute, monitor_id, start_minute, end_minute, 0 AS links
  FROM known k ANTI JOIN sources s USING (monitor_id, start_minute)
  UNION ALL
  SELECT l.origin_id, l.origin_minute, k.monitor_id, k.start_minute, k.end_minute, l.links + 1
  FROM led l JOIN sources s ON s.source_id = l.monitor_id AND s.source_minute = l.start_minute
  JOIN known k ON k.monitor_id = s.monitor_id AND k.start_minute = s.start_minute
)
SELECT origin_id AS monitor_id, origin_minute AS start_minute, count(*) AS episodes,
       count(DISTINCT led.monitor_id) AS monitors, max(end_minute) AS end_minute, max(links) AS longest_chain
FROM led GROUP BY origin_id, origin_minute"""

STREAM_CONGESTION_ALERTS = "WITH " + FEED_BUCKETS + r""",
fc AS (SELECT *, speed_sum::DOUBLE / vehicle_count AS mean_speed,
              CAST(least(floor(speed_sum::DOUBLE / vehicle_count / 10), 6) AS INTEGER) AS speed_class
       FROM feed_buckets)
SELECT b.monitor_id, b.bucket_start, b.mean_speed, a.speed_class AS previous_class, b.speed_class
FROM fc b JOIN fc a ON a.monitor_id = b.monitor_id AND a.bucket_start = b.bucket_start - INTERVAL 1 MINUTE
WHERE b.speed_class < 3 AND a.speed_class >= 3"""

JAM_LEAD_LAG = "WITH " + HISTORY + r""",
pairs AS (
  SELECT DISTINCT target_id, neighbor_id, k AS lag FROM monitor_links, (VALUES (1), (2), (3)) lags(k)
  WHERE neighbor_id <> target_id
),
counted AS (
  SELECT p.target_id, p.neighbor_id, p.lag, count(*) AS pairs, count(*) FILTER (WHERE n.speed_class < 3) AS both
  FROM pairs p
  JOIN classed t ON t.monitor_id = p.target_id AND t.speed_class < 3
  JOIN classed n ON n.monitor_id = p.neighbor_id AND n.bucket_start = t.bucket_start - p.lag * INTERVAL 1 MINUTE
  GROUP BY ALL
)
SELECT p.target_id, p.neighbor_id, CAST(p.lag AS INTEGER) AS lag, coalesce(c.pairs, 0) AS pairs,
       coalesce(c.both, 0) AS both_congested,
       CASE WHEN coalesce(c.pairs, 0) > 0 THEN c.both / c.pairs END AS share
FROM pairs p LEFT JOIN counted c USING (target_id, neighbor_id, lag)"""

LINK_VALIDATION = "WITH " + HISTORY + r""",
reporting AS (SELECT DISTINCT monitor_id FROM history),
summary AS (
  SELECT target_id, count(*) AS entries, count(DISTINCT neighbor_id) AS distinct_neighbors,
         bool_or(neighbor_id = target_id) AS self_included,
         list_sort(list(position)) = [0, 1, 2, 3, 4] AS positions_ok,
         count(DISTINCT neighbor_id) FILTER (WHERE neighbor_id NOT IN (SELECT monitor_id FROM reporting))
           AS silent_neighbors
  FROM monitor_links GROUP BY target_id
)
SELECT target_id, entries, distinct_neighbors, self_included, silent_neighbors,
       entries = 5 AND positions_ok AND distinct_neighbors = 5 AND self_included AND silent_neighbors = 0 AS ok
FROM summary"""

# ---------------------------------------------------------------- features

NEIGHBOR_HISTORY = "WITH " + HISTORY + r"""
SELECT l.target_id, l.position, l.neighbor_id, c.bucket_start, c.speed_sum, c.vehicle_count, c.mean_speed
FROM monitor_links l JOIN classed c ON c.monitor_id = l.neighbor_id"""

TRAINING_EXAMPLES = "WITH " + EXAMPLES + " SELECT target_id, bucket_start, features, label FROM examples"

TRAINING_LOOKBACK = ("WITH " + EXAMPLES + " SELECT target_id, bucket_start, features, label FROM examples"
                     " WHERE bucket_start BETWEEN TIMESTAMPTZ '2026-03-05 17:03:00+00'"
                     " AND TIMESTAMPTZ '2026-03-05 18:00:00+00'")

LAGGED_SPEEDS = "WITH " + EXAMPLES + r"""
SELECT e.target_id, e.bucket_start, l.position, CAST(k AS INTEGER) AS lag, l.neighbor_id, c.mean_speed
FROM examples e
JOIN monitor_links l ON l.target_id = e.target_id
JOIN (VALUES (1), (2), (3)) lags(k) ON TRUE
LEFT JOIN classed c ON c.monitor_id = l.neighbor_id AND c.bucket_start = e.bucket_start - k * INTERVAL 1 MINUTE"""

TRAIN_TEST_SPLIT = ("WITH " + EXAMPLES + " SELECT target_id, bucket_start, " + SPLIT_FLAG +
                    " AS is_train FROM examples")

FEATURE_COVERAGE = "WITH " + EXAMPLES + r"""
SELECT target_id, count(*) AS examples, CAST(sum(observed) AS BIGINT) AS observed,
       sum(observed) / (15 * count(*)) AS observed_share FROM examples GROUP BY ALL"""

LABEL_DISTRIBUTION = "WITH " + EXAMPLES + r"""
SELECT target_id, label, count(*) AS examples, count(*) FILTER (WHERE """ + SPLIT_FLAG + r""") AS train,
       count(*) FILTER (WHERE NOT (""" + SPLIT_FLAG + r""")) AS test
FROM examples GROUP BY ALL"""

FEATURES_AT_REQUESTS = "WITH " + HISTORY + "," + REQUESTS + r""",
lists AS (
  SELECT target_id, list(neighbor_id ORDER BY position) AS neighbors FROM monitor_links GROUP BY target_id
),
points AS (
  SELECT r.request_id, r.target_id, r.bucket_start, l.neighbors
  FROM parsed_requests r JOIN lists l USING (target_id) WHERE r.bucket_start IS NOT NULL
),""" + _model_features("points", "request_id") + r"""
SELECT p.request_id, p.target_id, p.bucket_start, f.features FROM points p JOIN point_features f USING (request_id)"""

# ---------------------------------------------------------------- registry, scoring and forecasts

LATEST_MODELS = "WITH " + LATEST + " SELECT target_id, version, path, accuracy, neighbors FROM latest_models"

MODEL_VERSION_HISTORY = r"""
WITH v AS (SELECT DISTINCT target_id, version, accuracy, neighbors FROM model_versions)
SELECT target_id, version,
  CAST(row_number() OVER (PARTITION BY target_id ORDER BY version DESC) AS INTEGER) AS version_rank,
  lead(version) OVER (PARTITION BY target_id ORDER BY version DESC) AS previous_version,
  accuracy - lead(accuracy) OVER (PARTITION BY target_id ORDER BY version DESC) AS accuracy_change,
  coalesce(neighbors <> lead(neighbors) OVER (PARTITION BY target_id ORDER BY version DESC), FALSE)
    AS neighbors_changed
FROM v"""

MODEL_STALENESS = "WITH " + LATEST + r""",
lists AS (
  SELECT target_id, list(neighbor_id ORDER BY position) AS neighbors FROM monitor_links GROUP BY target_id
)
SELECT l.target_id, m.version,
  (epoch(TIMESTAMPTZ '2026-03-06 00:00:00+00') - epoch(m.version)) / 3600.0 AS age_hours,
  coalesce(m.neighbors = l.neighbors, FALSE) AS list_matches,
  m.version IS NULL OR (epoch(TIMESTAMPTZ '2026-03-06 00:00:00+00') - epoch(m.version)) / 3600.0 > 24
    OR NOT coalesce(m.neighbors = l.neighbors, FALSE) AS retrain_due
FROM lists l LEFT JOIN latest_models m USING (target_id)"""

_FORECAST_BODY = r""",
answered AS (
  SELECT p.request_id, f.features, p.weights FROM points p JOIN point_features f USING (request_id)
),
scored AS (SELECT request_id, """ + _Z + r""" AS z FROM answered),
predicted AS (SELECT request_id, z, CAST(""" + _SCORE + r""" AS INTEGER) AS predicted_class FROM scored)
SELECT r.request_id, r.target_id, r.bucket_start,
  CASE WHEN r.bucket_start IS NOT NULL AND m.path IS NOT NULL THEN m.path END AS model_path,
  pr.predicted_class,
  CASE WHEN pr.predicted_class >= 3 THEN 'free_flowing' WHEN pr.predicted_class < 3 THEN 'congested' END AS status,
  CASE WHEN r.bucket_start IS NULL THEN 'bad_minute' WHEN m.path IS NULL THEN 'no_model' ELSE 'ok' END AS note
FROM parsed_requests r LEFT JOIN chosen m USING (request_id) LEFT JOIN predicted pr USING (request_id)"""

FORECAST_CONGESTION = "WITH " + HISTORY + "," + REQUESTS + "," + LATEST + r""",
chosen AS (
  SELECT r.request_id, m.path, m.neighbors, m.weights FROM parsed_requests r JOIN latest_models m USING (target_id)
),
points AS (
  SELECT r.request_id, r.bucket_start, c.neighbors, c.weights
  FROM parsed_requests r JOIN chosen c USING (request_id) WHERE r.bucket_start IS NOT NULL
),""" + _model_features("points", "request_id") + _FORECAST_BODY

FORECAST_POINT_IN_TIME = "WITH " + HISTORY + "," + REQUESTS + r""",
versions AS (SELECT DISTINCT ON (target_id, version) * FROM model_versions),
chosen AS (
  SELECT r.request_id, arg_max(m.path, m.version) AS path, arg_max(m.neighbors, m.version) AS neighbors,
         arg_max(m.weights, m.version) AS weights
  FROM parsed_requests r JOIN versions m ON m.target_id = r.target_id AND m.version <= r.bucket_start
  GROUP BY r.request_id
),
points AS (
  SELECT r.request_id, r.bucket_start, c.neighbors, c.weights
  FROM parsed_requests r JOIN chosen c USING (request_id) WHERE r.bucket_start IS NOT NULL
),""" + _model_features("points", "request_id") + _FORECAST_BODY

REQUEST_REJECTS = "WITH " + REQUESTS + r"""
SELECT request_id, target_id, requested_minute,
  CASE WHEN bucket_start IS NULL THEN 'bad_minute' ELSE 'no_model' END AS reason
FROM parsed_requests
WHERE bucket_start IS NULL OR target_id NOT IN (SELECT target_id FROM model_versions)"""

DUPLICATE_REQUESTS = "WITH " + REQUESTS + r"""
SELECT target_id, bucket_start, count(*) AS requests, arg_min(request_id, (submitted_at, request_id))
       AS first_request_id
FROM parsed_requests WHERE bucket_start IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

_SCORED_EXAMPLES = HISTORY + "," + LATEST + r""",
labels AS (
  SELECT c.monitor_id AS target_id, c.bucket_start, c.speed_class AS label, m.neighbors, m.weights,
         c.monitor_id || '|' || CAST(epoch(c.bucket_start) AS BIGINT) AS ex_id
  FROM classed c JOIN latest_models m ON m.target_id = c.monitor_id
),""" + _model_features("labels", "ex_id") + r""",
scored_examples AS (
  SELECT l.target_id, l.bucket_start, l.label,
         CAST(list_position(z, list_max(z)) - 1 AS INTEGER) AS predicted_class
  FROM (SELECT l.*, list_transform(l.weights, lambda r: list_dot_product(r, f.features)) AS z
        FROM labels l JOIN point_features f USING (ex_id)) l
)"""

SCORE_EXAMPLES = ("WITH " + _SCORED_EXAMPLES +
                  " SELECT *, predicted_class = label AS correct FROM scored_examples")

HOLDOUT_ACCURACY = "WITH " + _SCORED_EXAMPLES + r"""
SELECT target_id, count(*) AS n_test, count(*) FILTER (WHERE predicted_class = label) AS correct,
       count(*) FILTER (WHERE predicted_class = label) / count(*) AS accuracy,
       count(*) FILTER (WHERE predicted_class = label) / count(*) > 0 AS passes_gate
FROM scored_examples WHERE NOT (""" + SPLIT_FLAG + ") GROUP BY target_id"

CONFUSION_MATRIX = ("WITH " + _SCORED_EXAMPLES +
                    " SELECT target_id, label, predicted_class, count(*) AS examples FROM scored_examples GROUP BY ALL")

LEGACY_FEED_OVERLAP = "WITH " + HISTORY + r"""
SELECT l.monitor_id, count(*) AS overlap_minutes,
       count(*) FILTER (WHERE l.speed_sum = f.speed_sum AND l.vehicle_count = f.vehicle_count) AS agreeing_minutes,
       avg(abs(l.speed_sum / l.vehicle_count - f.speed_sum / f.vehicle_count)) AS mean_abs_speed_diff
FROM legacy l JOIN feed_buckets f ON l.monitor_id = f.monitor_id AND l.bucket_start = f.bucket_start
GROUP BY l.monitor_id"""

NEIGHBOR_SPEED_CORRELATION = "WITH " + HISTORY + r""",
pairs AS (
  SELECT DISTINCT target_id, neighbor_id, k AS lag FROM monitor_links, (VALUES (0), (1), (2), (3)) lags(k)
  WHERE neighbor_id <> target_id
),
paired AS (
  SELECT p.target_id, p.neighbor_id, p.lag, count(*) AS pairs, corr(t.mean_speed, n.mean_speed) AS r
  FROM pairs p
  JOIN classed t ON t.monitor_id = p.target_id
  JOIN classed n ON n.monitor_id = p.neighbor_id AND n.bucket_start = t.bucket_start - p.lag * INTERVAL 1 MINUTE
  GROUP BY ALL
)
SELECT p.target_id, p.neighbor_id, CAST(p.lag AS INTEGER) AS lag, coalesce(c.pairs, 0) AS pairs,
       CASE WHEN c.pairs >= 2 AND NOT isnan(c.r) THEN c.r END AS correlation
FROM pairs p LEFT JOIN paired c USING (target_id, neighbor_id, lag)"""

REPROCESS_QUARANTINE = "WITH " + HISTORY + r""",
plain AS (
  SELECT regexp_extract(value, 'monitor_id=([A-Za-z0-9]+) speed=([0-9]+)', 1) AS monitor_id, arrival_ts,
         TRY_CAST(regexp_extract(value, 'monitor_id=([A-Za-z0-9]+) speed=([0-9]+)', 2) AS INTEGER) AS speed
  FROM classified WHERE reason IS NOT NULL AND regexp_full_match(value, 'monitor_id=[A-Za-z0-9]+ speed=[0-9]+')
),
recovered AS (
  SELECT monitor_id, date_trunc('minute', arrival_ts) AS bucket_start, sum(speed) AS speed_sum, count(*) AS vehicle_count
  FROM plain WHERE speed IS NOT NULL GROUP BY ALL
),
corrected AS (
  SELECT r.monitor_id, r.bucket_start, h.speed_sum AS old_speed_sum, h.vehicle_count AS old_vehicle_count,
         CAST(r.speed_sum + coalesce(f.speed_sum, 0) AS BIGINT) AS speed_sum,
         CAST(r.vehicle_count + coalesce(f.vehicle_count, 0) AS BIGINT) AS vehicle_count
  FROM recovered r LEFT JOIN history h USING (monitor_id, bucket_start)
  LEFT JOIN feed_buckets f USING (monitor_id, bucket_start)
)
SELECT * FROM corrected WHERE (old_speed_sum, old_vehicle_count) IS DISTINCT FROM (speed_sum, vehicle_count)"""

PROPOSE_MONITOR_LINKS = "WITH " + HISTORY + r""",
plain AS (SELECT monitor_id, bucket_start, mean_speed FROM classed WHERE regexp_full_match(monitor_id, '[0-9]{4,}')),
lagged AS (
  SELECT m.monitor_id AS target_id, n.monitor_id AS neighbor_id, CAST(k AS INTEGER) AS lag,
         corr(m.mean_speed, n.mean_speed) AS correlation
  FROM plain m JOIN (VALUES (1), (2), (3)) lags(k) ON TRUE
  JOIN plain n ON n.bucket_start = m.bucket_start - k * INTERVAL 1 MINUTE AND n.monitor_id <> m.monitor_id
  GROUP BY ALL
  HAVING count(*) >= 30 AND min(m.mean_speed) < max(m.mean_speed) AND min(n.mean_speed) < max(n.mean_speed)
),
scored AS (
  SELECT * FROM lagged QUALIFY row_number() OVER (PARTITION BY target_id, neighbor_id ORDER BY correlation DESC, lag) = 1
),
chosen AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY correlation DESC, neighbor_id) <= 4
),
lists AS (
  SELECT * FROM chosen WHERE target_id IN (SELECT target_id FROM chosen GROUP BY ALL HAVING count(*) = 4)
  UNION ALL
  SELECT target_id, target_id, NULL, NULL FROM chosen GROUP BY ALL HAVING count(*) = 4
)
SELECT target_id, CAST(row_number() OVER (PARTITION BY target_id ORDER BY neighbor_id) - 1 AS INTEGER) AS position,
       neighbor_id, lag, correlation
FROM lists"""

SQL = {
    "propose_monitor_links": PROPOSE_MONITOR_LINKS,
    "reprocess_quarantine": REPROCESS_QUARANTINE,
    "neighbor_speed_correlation": NEIGHBOR_SPEED_CORRELATION,
    "legacy_feed_overlap": LEGACY_FEED_OVERLAP,
    "parse_messages": PARSE_MESSAGES,
    "reject_messages": REJECT_MESSAGES,
    "minute_buckets": MINUTE_BUCKETS,
    "encode_readings": ENCODE_READINGS,
    "redelivery_report": REDELIVERY_REPORT,
    "late_records_report": LATE_RECORDS_REPORT,
    "retry_candidates": RETRY_CANDIDATES,
    "ingest_quality_daily": INGEST_QUALITY_DAILY,
    "irregular_monitor_ids": IRREGULAR_MONITOR_IDS,
    "monitor_activity": MONITOR_ACTIVITY,
    "busiest_monitors": BUSIEST_MONITORS,
    "speed_band_histogram": SPEED_BAND_HISTOGRAM,
    "exact_speed_percentiles_daily": EXACT_SPEED_PERCENTILES_DAILY,
    "stale_monitors": STALE_MONITORS,
    "legacy_import": LEGACY_IMPORT,
    "legacy_rejects": LEGACY_REJECTS,
    "bucket_history": BUCKET_HISTORY,
    "kv_export": KV_EXPORT,
    "history_scan": HISTORY_SCAN,
    "mean_speed_class": MEAN_SPEED_CLASS,
    "hourly_congestion": HOURLY_CONGESTION,
    "bucket_rollup_15min": BUCKET_ROLLUP_15MIN,
    "daily_monitor_summary": DAILY_MONITOR_SUMMARY,
    "top_congested_monitors_daily": TOP_CONGESTED_MONITORS_DAILY,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE,
    "speed_anomalies": SPEED_ANOMALIES,
    "network_congestion_by_minute": NETWORK_CONGESTION_BY_MINUTE,
    "class_transitions": CLASS_TRANSITIONS,
    "rolling_mean_speed": ROLLING_MEAN_SPEED,
    "monitor_gaps": MONITOR_GAPS,
    "congestion_episodes": CONGESTION_EPISODES,
    "daily_episode_summary": DAILY_EPISODE_SUMMARY,
    "jam_lead_lag": JAM_LEAD_LAG,
    "jam_waves": JAM_WAVES,
    "link_validation": LINK_VALIDATION,
    "neighbor_history": NEIGHBOR_HISTORY,
    "training_examples": TRAINING_EXAMPLES,
    "training_lookback": TRAINING_LOOKBACK,
    "lagged_speeds": LAGGED_SPEEDS,
    "train_test_split": TRAIN_TEST_SPLIT,
    "feature_coverage": FEATURE_COVERAGE,
    "label_distribution": LABEL_DISTRIBUTION,
    "features_at_requests": FEATURES_AT_REQUESTS,
    "latest_models": LATEST_MODELS,
    "model_version_history": MODEL_VERSION_HISTORY,
    "model_staleness": MODEL_STALENESS,
    "forecast_congestion": FORECAST_CONGESTION,
    "forecast_point_in_time": FORECAST_POINT_IN_TIME,
    "request_rejects": REQUEST_REJECTS,
    "duplicate_requests": DUPLICATE_REQUESTS,
    "score_examples": SCORE_EXAMPLES,
    "holdout_accuracy": HOLDOUT_ACCURACY,
    "confusion_matrix": CONFUSION_MATRIX,
}
