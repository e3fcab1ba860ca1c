"""Date and time parsing for the two date formats the project API mixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO instants as the API writes approval dates, e.g. 2013-06-28T00:00:00Z.
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# US 12-hour text as the API writes closing dates, e.g. 6/30/2025 12:00:00 AM.
_US_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)$"
_US_PATTERN = "M/d/yyyy h:mm:ss a"


def parse_mixed_date(text: Column) -> Column:
    """ISO ``YYYY-MM-DDThh:mm:ssZ`` or US ``M/D/YYYY h:mm:ss AM`` text to a date.

    The ISO form gives its UTC calendar date, the US form its written date.
    Anything else, empty text and impossible dates (2/30) give null; parsing
    never raises, even under ANSI mode.
    """
    iso = F.to_date(F.try_to_timestamp(text, F.lit(_ISO_PATTERN)))
    us = F.to_date(F.try_to_timestamp(text, F.lit(_US_PATTERN)))
    return F.when(text.rlike(_ISO_SHAPE), iso).when(text.rlike(_US_SHAPE), us)


def whole_epoch_seconds(ts: Column) -> Column:
    """Epoch seconds with the fraction of a second dropped."""
    return F.unix_timestamp(ts)


def exact_epoch_seconds(ts: Column) -> Column:
    """Epoch seconds as a double, fractions kept."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
