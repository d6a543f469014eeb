"""Analysis jobs over the landed readings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_date, wall_date
from telemetra.operators import boards, fleet, models, quality, timeseries, transport
from telemetra.plans.common import accepted_messages, write_and_read
from telemetra.plans.ingest import ACCEPTED_MESSAGES_SQL
from telemetra.sources.tables import read_table


def _readings(spark, tables_dir):
    return read_table(spark, tables_dir, "readings")


def _clean(spark, tables_dir):
    return quality.clean_readings(_readings(spark, tables_dir))


def dedupe_readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table without repeats, with copy counts, written as a new version."""
    return write_and_read(spark, quality.count_copies(_readings(spark, tables_dir)), "readings_dedup")


DEDUPE_READINGS_TABLE_SQL = """
SELECT datetime_fetched, temperature, humidity, pi_id, count(*) AS copies
FROM readings GROUP BY ALL
"""


def implausible_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings no sensor could have produced, with the first failed check."""
    return quality.implausible_readings(_readings(spark, tables_dir))


IMPLAUSIBLE_READINGS_SQL = """
SELECT * FROM (
  SELECT datetime_fetched, temperature, humidity, pi_id,
    CASE WHEN datetime_fetched IS NULL OR temperature IS NULL OR humidity IS NULL OR pi_id IS NULL THEN 'null_value'
         WHEN NOT isfinite(temperature) THEN 'temperature_not_finite'
         WHEN temperature < -52.33e0 OR temperature > 263.96e0 THEN 'temperature_out_of_range'
         WHEN NOT isfinite(humidity) THEN 'humidity_not_finite'
         WHEN humidity < 0e0 OR humidity > 100e0 THEN 'humidity_out_of_range'
    END AS reason
  FROM readings) WHERE reason IS NOT NULL
"""

# The clean readings: distinct rows that pass every plausibility check.
CLEAN_READINGS_SQL = """
SELECT DISTINCT datetime_fetched, temperature, humidity, pi_id FROM readings
WHERE datetime_fetched IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND pi_id IS NOT NULL
  AND isfinite(temperature) AND temperature BETWEEN -52.33e0 AND 263.96e0
  AND isfinite(humidity) AND humidity BETWEEN 0e0 AND 100e0
"""


def device_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device ids that differ only by case or surrounding white space."""
    return quality.device_id_variants(_readings(spark, tables_dir))


DEVICE_ID_VARIANTS_SQL = r"""
WITH ids AS (SELECT pi_id, count(*) AS rows FROM readings WHERE pi_id IS NOT NULL GROUP BY pi_id),
n AS (SELECT *, lower(regexp_replace(pi_id, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_id FROM ids)
SELECT norm_id, pi_id, rows, spellings
FROM (SELECT *, count(*) OVER (PARTITION BY norm_id) AS spellings FROM n)
WHERE spellings >= 2
"""


def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily climate summary per device over clean readings."""
    return fleet.device_daily_summary(_clean(spark, tables_dir))


DEVICE_DAILY_SUMMARY_SQL = f"""
SELECT pi_id, CAST(datetime_fetched AS DATE) AS reading_date, count(*) AS readings,
  min(temperature) AS min_f, max(temperature) AS max_f, avg(temperature) AS mean_f,
  min(humidity) AS min_rh, max(humidity) AS max_rh, avg(humidity) AS mean_rh,
  min(datetime_fetched) AS first_at, max(datetime_fetched) AS last_at
FROM ({CLEAN_READINGS_SQL}) GROUP BY ALL
"""


def hourly_device_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means per device of Celsius, humidity and dew point."""
    return fleet.hourly_device_averages(_clean(spark, tables_dir))


def latest_reading_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent reading of every device by device time."""
    return fleet.latest_reading_per_device(_readings(spark, tables_dir))


LATEST_READING_PER_DEVICE_SQL = """
SELECT pi_id, datetime_fetched, temperature, humidity, readings FROM (
  SELECT *, count(*) OVER (PARTITION BY pi_id) AS readings,
         row_number() OVER (PARTITION BY pi_id ORDER BY datetime_fetched DESC,
                            temperature DESC NULLS LAST, humidity DESC NULLS LAST) AS rn
  FROM readings WHERE pi_id IS NOT NULL AND datetime_fetched IS NOT NULL)
WHERE rn = 1
"""


def reporting_gaps(spark: SparkSession, tables_dir: str, gap_s: int = 300) -> DataFrame:
    """Intervals longer than ``gap_s`` seconds without a reading, per device."""
    return timeseries.reporting_gaps(_readings(spark, tables_dir), gap_s)


REPORTING_GAPS_SQL = """
SELECT pi_id, prev AS gap_start, datetime_fetched AS gap_end,
       CAST(floor(epoch_us(datetime_fetched) / 1e6 - epoch_us(prev) / 1e6) AS BIGINT) AS gap_s
FROM (SELECT pi_id, datetime_fetched,
             lag(datetime_fetched) OVER (PARTITION BY pi_id ORDER BY datetime_fetched) AS prev
      FROM (SELECT DISTINCT pi_id, datetime_fetched FROM readings
            WHERE pi_id IS NOT NULL AND datetime_fetched IS NOT NULL))
WHERE prev IS NOT NULL AND epoch_us(datetime_fetched) - epoch_us(prev) > 300000000
"""


def device_uptime_sessions(spark: SparkSession, tables_dir: str, gap_s: int = 300) -> DataFrame:
    """Continuous reporting sessions per device, split at outages."""
    return timeseries.device_uptime_sessions(_readings(spark, tables_dir), gap_s)


DEVICE_UPTIME_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT pi_id, datetime_fetched FROM readings
           WHERE pi_id IS NOT NULL AND datetime_fetched IS NOT NULL),
f AS (SELECT pi_id, datetime_fetched,
        CASE WHEN lag(datetime_fetched) OVER w IS NULL
               OR epoch_us(datetime_fetched) - epoch_us(lag(datetime_fetched) OVER w) > 300000000
             THEN 1 ELSE 0 END AS opens
      FROM t WINDOW w AS (PARTITION BY pi_id ORDER BY datetime_fetched)),
s AS (SELECT pi_id, datetime_fetched,
        sum(opens) OVER (PARTITION BY pi_id ORDER BY datetime_fetched ROWS UNBOUNDED PRECEDING) AS sid
      FROM f)
SELECT pi_id, min(datetime_fetched) AS session_start, max(datetime_fetched) AS session_end,
       count(*) AS readings,
       CAST(floor((epoch_us(max(datetime_fetched)) - epoch_us(min(datetime_fetched))) / 1e6) AS BIGINT) AS duration_s
FROM s GROUP BY pi_id, sid
"""


def fleet_daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact reporting devices, rows and distinct rows per day."""
    return fleet.fleet_daily_active_devices(_readings(spark, tables_dir))


FLEET_DAILY_ACTIVE_DEVICES_SQL = """
SELECT CAST(datetime_fetched AS DATE) AS reading_date, count(DISTINCT pi_id) AS devices,
       sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT datetime_fetched, temperature, humidity, pi_id, count(*) AS n FROM readings
      WHERE datetime_fetched IS NOT NULL GROUP BY ALL)
GROUP BY 1
"""


def approx_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices per day and overall, from readings and messages."""
    r = fleet.approx_distinct_by_day(
        _readings(spark, tables_dir), wall_date(F.col("datetime_fetched")), "readings"
    )
    m = fleet.approx_distinct_by_day(
        accepted_messages(spark, tables_dir), utc_date(F.col("received_at")), "messages"
    )
    return r.unionByName(m)


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature and humidity percentiles per device."""
    names = {"temperature": ["p05_f", "p50_f", "p95_f"], "humidity": ["p05_rh", "p50_rh", "p95_rh"]}
    return transport.quantiles(_clean(spark, tables_dir), "pi_id", names, [0.05, 0.5, 0.95], "readings")


def temperature_jumps(spark: SparkSession, tables_dir: str, max_jump_f: float = 18.0, within_s: int = 600) -> DataFrame:
    """Sudden temperature jumps between consecutive clean readings of a device."""
    return timeseries.temperature_jumps(_clean(spark, tables_dir), max_jump_f, within_s)


TEMPERATURE_JUMPS_SQL = f"""
SELECT pi_id, prev_at, datetime_fetched, prev_f, temperature, temperature - prev_f AS jump_f
FROM (SELECT pi_id, datetime_fetched, temperature,
        lag(datetime_fetched) OVER w AS prev_at, lag(temperature) OVER w AS prev_f
      FROM ({CLEAN_READINGS_SQL})
      WINDOW w AS (PARTITION BY pi_id ORDER BY datetime_fetched, temperature, humidity))
WHERE prev_at IS NOT NULL AND epoch_us(datetime_fetched) - epoch_us(prev_at) <= 600000000
  AND abs(temperature - prev_f) > 18e0
"""


def top_devices_by_mean_temperature(
    spark: SparkSession, tables_dir: str, k: int = 10, start=None, end=None
) -> DataFrame:
    """The k warmest devices by mean temperature of their clean readings."""
    return fleet.top_devices_by_mean_temperature(_clean(spark, tables_dir), k, start, end)


TOP_DEVICES_BY_MEAN_TEMPERATURE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_f DESC, readings DESC, pi_id) AS INTEGER) AS rank,
       pi_id, readings, mean_f
FROM (SELECT pi_id, count(*) AS readings, avg(temperature) AS mean_f FROM ({CLEAN_READINGS_SQL}) GROUP BY pi_id)
ORDER BY rank LIMIT 10
"""


def resample_minute_grid(spark: SparkSession, tables_dir: str, max_fill_min: int = 10) -> DataFrame:
    """Each device's clean readings on a regular one-minute grid."""
    return timeseries.resample_minute_grid(_clean(spark, tables_dir), max_fill_min)


def forecast_device_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's hourly mean temperature forecast for the day after its last reading."""
    return models.forecast_next_day(_clean(spark, tables_dir))


def detect_sensor_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of devices that look faulty in readings and raw frames, and faults of
    boards since their very first sample, from the boards' own logs."""
    days = models.detect_faults(_readings(spark, tables_dir), read_table(spark, tables_dir, "sensor_frames"))
    found = boards.board_faults(read_table(spark, tables_dir, "board_log"))
    return days.drop("day").withColumn("board_serial", F.lit(None).cast("long")).unionByName(found)


def reconcile_landed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: accepted message readings against the landed table,
    with readings missing from the table and rows no message backs."""
    return quality.reconcile(accepted_messages(spark, tables_dir), _readings(spark, tables_dir))


RECONCILE_LANDED_READINGS_SQL = f"""
WITH a AS (SELECT datetime_fetched, temperature, humidity, pi_id, count(*) AS e
           FROM ({ACCEPTED_MESSAGES_SQL}) GROUP BY ALL),
b AS (SELECT datetime_fetched, temperature, humidity, pi_id, count(*) AS l FROM readings GROUP BY ALL),
j AS (SELECT coalesce(a.pi_id, b.pi_id) AS pi_id,
             CAST(coalesce(a.datetime_fetched, b.datetime_fetched) AS DATE) AS reading_date,
             coalesce(e, 0) AS e, coalesce(l, 0) AS l
      FROM a FULL OUTER JOIN b
        ON a.datetime_fetched IS NOT DISTINCT FROM b.datetime_fetched
       AND a.temperature IS NOT DISTINCT FROM b.temperature
       AND a.humidity IS NOT DISTINCT FROM b.humidity
       AND a.pi_id IS NOT DISTINCT FROM b.pi_id)
SELECT pi_id, reading_date, sum(e) AS expected_rows, sum(l) AS landed_rows,
       sum(greatest(e - l, 0)) AS missing_rows, sum(greatest(l - e, 0)) AS unexpected_rows
FROM j GROUP BY ALL
"""


def device_daily_completeness(spark: SparkSession, tables_dir: str, interval_s: int = 30) -> DataFrame:
    """Per device and day: distinct reporting seconds against a board's 30-second schedule."""
    return fleet.device_daily_completeness(_readings(spark, tables_dir), interval_s)


DEVICE_DAILY_COMPLETENESS_SQL = """
SELECT pi_id, CAST(datetime_fetched AS DATE) AS reading_date, count(*) AS rows,
       count(DISTINCT epoch_us(datetime_fetched) // 30000000) AS slots, CAST(2880 AS BIGINT) AS expected,
       count(DISTINCT epoch_us(datetime_fetched) // 30000000) / 2880.0 AS coverage,
       min(datetime_fetched) AS first_at, max(datetime_fetched) AS last_at
FROM readings WHERE pi_id IS NOT NULL AND datetime_fetched IS NOT NULL
GROUP BY ALL
"""
