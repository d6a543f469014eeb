"""Frame checks, calibration and derived measurements over many devices.

Boards sample a humidity/temperature sensor whose raw frames are a 16-bit word
plus a CRC-8. These transforms run the sensor's conversion formulas over a
fleet's logged frames or over the stored readings, as column expressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions import crc, psychrometry as ps


def validate_frames(df: DataFrame, frame_cols=("temp_frame", "rh_frame"), suffix_map=None) -> DataFrame:
    """Add ``<name>_ok`` per frame column: true when intact, false when corrupt
    or not three bytes long, null for a null frame.

    Default names are ``temp_ok`` and ``rh_ok``. The word and check byte get
    their own projection, so each is extracted once per frame rather than once
    per CRC bit.
    """
    names = suffix_map or {"temp_frame": "temp_ok", "rh_frame": "rh_ok"}
    for c in frame_cols:
        f = F.col(c)
        staged = df.withColumn("_w", crc.frame_word(f)).withColumn("_k", crc.frame_check_byte(f))
        ok = F.when(f.isNull(), F.lit(None).cast("boolean")).otherwise(
            (F.octet_length(f) == 3) & F.coalesce(crc.crc8_of_word(F.col("_w")) == F.col("_k"), F.lit(False))
        )
        df = staged.withColumn(names.get(c, f"{c}_ok"), ok).drop("_w", "_k")
    return df


def _word_if(df: DataFrame, frame: str, check_crc: bool, ok_col: str):
    f = F.col(frame)
    w = crc.frame_word(f)
    if not check_crc:
        return df, F.when(F.octet_length(f) == 3, w)
    if ok_col not in df.columns:
        df = validate_frames(df, (frame,), {frame: ok_col})
    return df, F.when(F.col(ok_col), w)


def calibrate_temperature(
    df: DataFrame, resolution: str = "resolution", check_crc: bool = True, frame: str = "temp_frame"
) -> DataFrame:
    """Add ``temp_c``: degrees Celsius from the temperature frame.

    Null when the frame fails its CRC (unless ``check_crc`` is off, which still
    needs exactly three bytes) or the resolution is null or outside 0-3. A
    ``temp_ok`` column from ``validate_frames`` is reused when present.
    """
    had = set(df.columns)
    df, word = _word_if(df, frame, check_crc, "temp_ok")
    res = F.col(resolution) if isinstance(resolution, str) else F.lit(resolution)
    out = df.withColumn("temp_c", ps.celsius_from_word(word, res))
    return out.drop(*[c for c in ("temp_ok",) if c not in had and c in out.columns])


def calibrate_humidity(df: DataFrame, resolution: str = "resolution", frame: str = "rh_frame") -> DataFrame:
    """Add ``rh``: relative humidity in percent from the humidity frame,
    clamped to 0-100; null for a corrupt frame or a bad resolution. An
    ``rh_ok`` column from ``validate_frames`` is reused when present."""
    had = set(df.columns)
    df, word = _word_if(df, frame, True, "rh_ok")
    res = F.col(resolution) if isinstance(resolution, str) else F.lit(resolution)
    out = df.withColumn("rh", ps.humidity_from_word(word, res))
    return out.drop(*[c for c in ("rh_ok",) if c not in had and c in out.columns])


def convert_temperature(df: DataFrame, to: str = "C", source: str = "temperature", target: str | None = None) -> DataFrame:
    """Add a converted temperature column.

    ``to="C"`` reads Fahrenheit and adds ``temperature_c``; ``to="F"`` reads
    Celsius and adds ``temperature_f``. Nulls, NaN and infinities pass through.
    """
    if to == "C":
        return df.withColumn(target or "temperature_c", ps.celsius(F.col(source)))
    if to == "F":
        return df.withColumn(target or "temperature_f", ps.fahrenheit(F.col(source)))
    raise ValueError("to must be 'C' or 'F'")


def with_dew_point(
    df: DataFrame, temp_c: str = "temperature_c", humidity: str = "humidity", target: str = "dew_point_c"
) -> DataFrame:
    """Add the Magnus-formula dew point in Celsius."""
    return df.withColumn(target, ps.dew_point(F.col(temp_c), F.col(humidity)))


def with_ambient_humidity(
    df: DataFrame,
    ambient_c,
    dew_point: str | None = None,
    temp_c: str = "temp_c",
    humidity: str = "rh",
    target: str = "rh_ambient",
) -> DataFrame:
    """Add humidity re-expressed at another temperature.

    ``ambient_c`` is a column name or a number (a common reference). When no
    dew point column is given, it is computed first as ``dew_point_c``.
    """
    if dew_point is None:
        df = with_dew_point(df, temp_c, humidity, "dew_point_c")
        dew_point = "dew_point_c"
    amb = F.col(ambient_c) if isinstance(ambient_c, str) else F.lit(float(ambient_c))
    return df.withColumn(target, ps.humidity_at(F.col(dew_point), amb))
