"""Band values: catalog text to integers, and per-pixel NDVI."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from fieldpulse.schemas import BAND_MAX, BAND_MIN


def parse_band(text: Column, default: int) -> Column:
    """Catalog band text as an integer sample.

    Surrounding white space is ignored, the text is read as a decimal
    number and truncated toward zero; absent text gives ``default`` and
    text that is not a number gives NULL.  Decimal parsing (not double)
    keeps ``NaN`` and ``Infinity`` out.
    """
    as_decimal = F.trim(text).try_cast("decimal(38,18)")
    return F.when(text.isNull(), F.lit(default)).otherwise(as_decimal.try_cast("int"))


def band_in_range(value: Column) -> Column:
    return value.isNotNull() & value.between(BAND_MIN, BAND_MAX)


def pixel_ndvi(nir: Column, red: Column) -> Column:
    """``(nir - red) / (nir + red)`` in double precision; NULL when the sum is 0."""
    nir_d = nir.cast("double")
    red_d = red.cast("double")
    return F.try_divide(nir_d - red_d, nir_d + red_d)
