"""Sensor calibration and Magnus-formula psychrometry as column expressions.

All arithmetic is in doubles and keeps the operation order of the sensor's
datasheet formulas, so results are bit-stable across engines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolution setting (0-3) to the mask applied to the raw 16-bit word.
TEMPERATURE_MASKS = (0xFFFE, 0xFFF8, 0xFFFC, 0xFFF0)
HUMIDITY_MASKS = (0xFFF8, 0xFF80, 0xFFE0, 0xFFF0)

# Magnus coefficients, and the log10-to-ln factor as the sensor datasheet formulas write it.
MAGNUS_B = 17.62
MAGNUS_C = 243.12
LOG10_E = 0.4343


def _masked(word: Column, resolution: Column, masks: tuple[int, ...]) -> Column:
    mask = F.element_at(F.array(*[F.lit(m) for m in masks]), resolution + 1)
    valid = resolution.between(0, len(masks) - 1)
    return F.when(valid, word.bitwiseAND(mask))


def celsius_from_word(word: Column, resolution: Column) -> Column:
    """175.72 * (word & mask) / 65536 - 46.85, not clamped; null for a bad resolution."""
    m = _masked(word, resolution, TEMPERATURE_MASKS)
    return F.lit(175.72) * m / F.lit(65536.0) - F.lit(46.85)


def clamp_percent(x: Column) -> Column:
    """Clamp to 0-100; a null stays null instead of becoming 100."""
    return F.when(x.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), x)))


def humidity_from_word(word: Column, resolution: Column) -> Column:
    """125 * (word & mask) / 65536 - 6, clamped to 0-100."""
    m = _masked(word, resolution, HUMIDITY_MASKS)
    return clamp_percent(F.lit(125.0) * m / F.lit(65536.0) - F.lit(6.0))


def fahrenheit(celsius: Column) -> Column:
    return celsius * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def celsius(fahrenheit_: Column) -> Column:
    return (fahrenheit_ - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def magnus(t: Column) -> Column:
    """m(t) = 17.62 * t / (243.12 + t); null when the denominator is 0."""
    return F.try_divide(F.lit(MAGNUS_B) * t, F.lit(MAGNUS_C) + t)


def dew_point(temp_c: Column, rh: Column) -> Column:
    """Magnus dew point in Celsius.

    g = (log10(RH) - 2) / 0.4343 + m(T); D = 243.12 * g / (17.62 - g).
    Null when an input is null or not finite, RH is 0 or less, or a
    denominator is 0. Humidity above 100 is not refused.
    """
    ok = _finite(temp_c) & _finite(rh) & (rh > F.lit(0.0))
    g = (F.log10(rh) - F.lit(2.0)) / F.lit(LOG10_E) + magnus(temp_c)
    d = F.try_divide(F.lit(MAGNUS_C) * g, F.lit(MAGNUS_B) - g)
    return F.when(ok, d)


def humidity_at(dew_point_c: Column, ambient_c: Column) -> Column:
    """Relative humidity at another temperature, from the dew point.

    10 ^ ((m(D) - m(A)) * 0.4343 + 2), clamped to 0-100; null when D or A is null.
    """
    x = F.pow(F.lit(10.0), (magnus(dew_point_c) - magnus(ambient_c)) * F.lit(LOG10_E) + F.lit(2.0))
    return clamp_percent(F.when(dew_point_c.isNotNull() & ambient_c.isNotNull(), x))
