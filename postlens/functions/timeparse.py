"""ISO 8601 timestamps as they appear in activity JSON."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Extended form with a full date: 2017-03-01, 2017-03-01T12, 2017-03-01T12:00Z,
# 2017-03-01 12:00:00.123+02:00, ... Groups: year, month, day, hour, minute,
# second, fraction, zone.
EXTENDED = (r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})([.,]\d+)?)?)?)?"
            r"(Z|[+-]\d{2}(?::?\d{2})?)?$")
# Basic (compact) form: 20170301, 20170301T1200Z, 20170301T120000.5+0200, ...
BASIC = (r"^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})?(\d{2})?([.,]\d+)?)?"
         r"(Z|[+-]\d{2}(?::?\d{2})?)?$")

# Extended form with nothing left out, as collectors write it; Spark reads it as it is.
COMPLETE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?\z"


def parse_iso8601(text: Column) -> Column:
    """Parse an ISO 8601 date-time into a TIMESTAMP, or NULL.

    A full date is required; missing minutes and seconds are zero; offsets
    convert to UTC; a value without a zone is read in the session time zone,
    which the jobs set to UTC. ``text`` should be a column reference: it is
    used several times in the expression.
    """
    def part(i: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(text, EXTENDED, i), F.lit("")),
                          F.nullif(F.regexp_extract(text, BASIC, i), F.lit("")))

    def or_zero(c: Column) -> Column:
        return F.coalesce(c, F.lit("00"))

    normal = F.concat(
        part(1), F.lit("-"), part(2), F.lit("-"), part(3), F.lit("T"),
        or_zero(part(4)), F.lit(":"), or_zero(part(5)), F.lit(":"), or_zero(part(6)),
        F.coalesce(F.translate(part(7), ",", "."), F.lit("")), F.coalesce(part(8), F.lit("")))
    return F.try_to_timestamp(F.when(text.rlike(COMPLETE), text)
                              .when(text.rlike(EXTENDED) | text.rlike(BASIC), normal))
