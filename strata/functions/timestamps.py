"""Strict ISO-8601 parsing that never throws under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, optional ('T' or space) HH:MM[:SS[.fraction]], optional Z or +-HH:MM
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"
_ISO_TIME_REQUIRED = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

_WITH_SECONDS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?\z"

_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_timestamp(col: Column | str, require_time: bool = False) -> Column:
    """Parse ISO text to a timestamp; NULL for anything else.

    Accepts ``YYYY-MM-DD`` (unless ``require_time``), then 'T' or a space and ``HH:MM[:SS[.fraction]]``, then an
    optional ``Z`` or ``+-HH:MM``. Text without an offset is UTC whatever the session zone is. Impossible
    calendar values (month 13, 30 February, hour 25) give NULL. Fractions beyond microseconds are truncated.

    Text with seconds, the usual case, is validated by one pattern and cast. Any other is completed to ``date time+zone``
    first, which takes several more regular-expression evaluations.
    """
    s = F.col(col) if isinstance(col, str) else col
    pattern = _ISO_TIME_REQUIRED if require_time else _ISO
    zone = F.regexp_extract(s, _ZONE, 1)
    core = F.regexp_replace(s, _ZONE, "")
    n = F.length(core)
    completed = F.when(n == 10, F.concat(core, F.lit(" 00:00:00"))) \
        .when(n == 16, F.concat(core, F.lit(":00"))) \
        .otherwise(core)
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    parsed = F.concat(completed, offset).try_cast("timestamp")
    zoned = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    usual = F.when(zoned, s).otherwise(F.concat(s, F.lit("Z"))).try_cast("timestamp")
    return F.when(s.rlike(_WITH_SECONDS), usual).when(s.rlike(pattern), parsed).otherwise(F.lit(None).cast("timestamp"))
