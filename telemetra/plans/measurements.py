"""Jobs over raw sensor frames and stored readings: checks, calibration and
derived measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.crc import CRC_BIT_MASKS
from telemetra.operators import measurements as m
from telemetra.operators import wire
from telemetra.plans.common import write_and_read
from telemetra.schema import READING_COLUMNS
from telemetra.sources.tables import read_table


def _frames(spark, tables_dir):
    return read_table(spark, tables_dir, "sensor_frames")


def _readings(spark, tables_dir):
    return read_table(spark, tables_dir, "readings")


def validate_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRC-8 check result for both frames of every sample row."""
    return m.validate_frames(_frames(spark, tables_dir)).select("sample_id", "temp_ok", "rh_ok")


def _word_sql(col: str) -> str:
    return f"('0x' || substr(hex({col}), 1, 4))::INTEGER"


def _frame_ok_sql(col: str) -> str:
    """DuckDB text of the CRC-8 check (parity form, masks from the polynomial)."""
    word = _word_sql(col)
    crc = " | ".join(f"((bit_count({word} & {k})::INTEGER & 1) << {j})" for j, k in enumerate(CRC_BIT_MASKS))
    check = f"('0x' || substr(hex({col}), 5, 2))::INTEGER"
    return f"(CASE WHEN {col} IS NULL THEN NULL WHEN octet_length({col}) <> 3 THEN false ELSE ({crc}) = {check} END)"


VALIDATE_FRAMES_SQL = f"""
SELECT sample_id, {_frame_ok_sql("temp_frame")} AS temp_ok, {_frame_ok_sql("rh_frame")} AS rh_ok
FROM sensor_frames
"""


def stamp_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoneless sample time from each board clock tuple."""
    return wire.stamp_samples(_frames(spark, tables_dir)).select("sample_id", "sampled_at")


# Board clock tuple to a zoneless time; null for short tuples, null parts or
# impossible calendar times.
_STAMP_SQL = """CASE WHEN len(clock) >= 7 THEN try(make_timestamp(
    clock[1], clock[2], clock[3], clock[5], clock[6], clock[7])) END"""

STAMP_SAMPLES_SQL = f"""
SELECT sample_id, {_STAMP_SQL} AS sampled_at FROM sensor_frames
"""


def calibrate_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees Celsius per sample; null for a corrupt frame or bad resolution."""
    f = m.calibrate_temperature(_frames(spark, tables_dir))
    return f.select("sample_id", "resolution", "temp_c")


CALIBRATE_TEMPERATURE_SQL = f"""
SELECT sample_id, resolution,
  CASE WHEN {_frame_ok_sql("temp_frame")} AND resolution BETWEEN 0 AND 3
       THEN 175.72e0 * ({_word_sql("temp_frame")} & [65534, 65528, 65532, 65520][resolution + 1]) / 65536e0 - 46.85e0
  END AS temp_c
FROM sensor_frames
"""


def calibrate_temperature_unchecked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees Celsius per sample without the CRC check (three-byte frames only)."""
    f = m.calibrate_temperature(_frames(spark, tables_dir), check_crc=False)
    return f.select("sample_id", "resolution", "temp_c")


CALIBRATE_TEMPERATURE_UNCHECKED_SQL = f"""
SELECT sample_id, resolution,
  CASE WHEN octet_length(temp_frame) = 3 AND resolution BETWEEN 0 AND 3
       THEN 175.72e0 * ({_word_sql("temp_frame")} & [65534, 65528, 65532, 65520][resolution + 1]) / 65536e0 - 46.85e0
  END AS temp_c
FROM sensor_frames
"""


def calibrate_humidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative humidity per sample, clamped to 0-100; null for a corrupt frame."""
    f = m.calibrate_humidity(_frames(spark, tables_dir))
    return f.select("sample_id", "resolution", "rh")


CALIBRATE_HUMIDITY_SQL = f"""
SELECT sample_id, resolution,
  CASE WHEN {_frame_ok_sql("rh_frame")} AND resolution BETWEEN 0 AND 3
       THEN greatest(0e0, least(100e0,
            125e0 * ({_word_sql("rh_frame")} & [65528, 65408, 65504, 65520][resolution + 1]) / 65536e0 - 6e0))
  END AS rh
FROM sensor_frames
"""


def convert_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings with degrees Celsius added."""
    return m.convert_temperature(_readings(spark, tables_dir), "C")


CONVERT_TEMPERATURE_SQL = """
SELECT datetime_fetched, temperature, humidity, pi_id, (temperature - 32e0) * 5e0 / 9e0 AS temperature_c
FROM readings
"""


def readings_dew_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings with Celsius and the Magnus dew point added."""
    r = m.convert_temperature(_readings(spark, tables_dir), "C")
    return m.with_dew_point(r, "temperature_c", "humidity")


def readings_humidity_at_reference(spark: SparkSession, tables_dir: str, reference_c: float = 20.0) -> DataFrame:
    """Stored readings' humidity re-expressed at a common reference temperature."""
    r = m.convert_temperature(_readings(spark, tables_dir), "C")
    r = m.with_dew_point(r, "temperature_c", "humidity")
    r = m.with_ambient_humidity(r, reference_c, dew_point="dew_point_c", target="rh_at_reference")
    return r.select(*READING_COLUMNS, "dew_point_c", "rh_at_reference")


def frames_ambient_humidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's humidity re-expressed at the site's ambient temperature."""
    f = m.calibrate_humidity(m.calibrate_temperature(_frames(spark, tables_dir)))
    f = m.with_ambient_humidity(f, "ambient_c", temp_c="temp_c", humidity="rh")
    return f.select("sample_id", "dew_point_c", "ambient_c", "rh_ambient")


FRAME_CRC_ERROR_RATE_SQL = f"""
SELECT pi_id, sample_date, count(*) AS samples,
       count(*) FILTER (WHERE NOT coalesce(temp_ok, false)) AS temp_bad,
       count(*) FILTER (WHERE NOT coalesce(rh_ok, false)) AS rh_bad,
       count(*) FILTER (WHERE NOT (coalesce(temp_ok, false) AND coalesce(rh_ok, false))) / count(*) AS bad_share
FROM (SELECT pi_id, CAST({_STAMP_SQL} AS DATE) AS sample_date,
             {_frame_ok_sql("temp_frame")} AS temp_ok, {_frame_ok_sql("rh_frame")} AS rh_ok
      FROM (SELECT *, row_number() OVER (PARTITION BY sample_id) AS rn FROM sensor_frames) WHERE rn = 1)
GROUP BY ALL
"""


def calibrated_sample_table(frames: DataFrame) -> DataFrame:
    """One wide row per distinct sample with every derived measurement.

    Rows sharing a sample_id are copies, so one is kept per id before any
    arithmetic.
    """
    distinct = frames.dropDuplicates(["sample_id"])
    cal = wire.calibrate_frames(distinct)
    cal = m.with_ambient_humidity(cal, "ambient_c", temp_c="temp_c", humidity="rh")
    return cal.select(
        "sample_id", "pi_id", "sampled_at", "resolution", "temp_ok", "rh_ok",
        "temp_c", "temp_f", "rh", "dew_point_c", "rh_ambient",
    )


def calibrated_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide calibrated-sample table, written for analysts and read back."""
    return write_and_read(spark, calibrated_sample_table(_frames(spark, tables_dir)), "calibrated_samples")


def frame_crc_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of corrupt samples per device and sample date."""
    f = _frames(spark, tables_dir).dropDuplicates(["sample_id"])
    f = m.validate_frames(wire.stamp_samples(f))
    tb = ~F.coalesce(F.col("temp_ok"), F.lit(False))
    hb = ~F.coalesce(F.col("rh_ok"), F.lit(False))
    agg = f.groupBy("pi_id", F.to_date("sampled_at").alias("sample_date")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(tb.cast("int")).cast("bigint").alias("temp_bad"),
        F.sum(hb.cast("int")).cast("bigint").alias("rh_bad"),
        F.sum((tb | hb).cast("int")).alias("_bad"),
    )
    return agg.select(
        "pi_id", "sample_date", "samples", "temp_bad", "rh_bad", (F.col("_bad") / F.col("samples")).alias("bad_share")
    )

