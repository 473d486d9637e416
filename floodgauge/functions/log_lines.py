"""Regex patterns and timestamp parsing for access log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    substring,
    substring_index,
    try_to_timestamp,
    when,
)

from floodgauge.functions.times import HOUR_S, MINUTE_S

# The log format accepted by preprocessing, matched anywhere in a line:
#   A.B.C.D - - [TIME] "METHOD URL HTTP/1.N" STATUS SIZE
# If the match fails for the first address and the first method after it, later ones fail too.
# Atomic groups prevent that backtracking, so matching stays linear even for malicious URLs.
STRICT_LOG_PATTERN = (
    r"(?>.*?(?<!\d)(\d++\.\d++\.\d++\.\d++) - - \[)"
    r'(?>(.*?)\] "([\p{L}\p{N}_]++) )'
    r'(.*?) HTTP/1\.\d++" (\d++) (\d++)'
)
STRICT_FIELDS = ("ip", "original_time", "method", "url", "status_text", "size_text")

# The combined log format, matched at the start of a line:
#   CLIENT IDENT USER [TIME] "METHOD URL HTTP/V" STATUS SIZE "REFERRER" "AGENT"
COMBINED_LOG_PATTERN = (
    r"([^ ]++) [^ ]++ ([^ ]++) \[([^\]]*+)\] "
    r'"([^ ]++) (.*?) HTTP/([\d.]++)" (\d{3}) (-|\d{1,18})(?= |\z)'
    r'(?:( )"([^"]*+)" "([^"]*+)")?'
)
COMBINED_FIELDS = (
    "client",
    "user_name",
    "original_time",
    "method",
    "url",
    "http_version",
    "status_text",
    "size_text",
    "tail_mark",
    "referrer",
    "agent",
)

# A log timestamp, such as 22/Jan/2019:03:56:14 +0330. Zero-padding is optional except for the year.
_LOG_TIME_PATTERN = r"^\d\d?/[A-Za-z]{3}/(?!0000)\d{4}:\d\d?:\d\d?:\d\d?\z"
_LOG_TIME_FORMAT = "d/MMM/yyyy:H:m:s"
_ZONE_OFFSET_PATTERN = r"^[^ ]*+ [+-](0\d|1[0-7])[0-5]\d\z"


def parse_wall_clock_time(log_time: Column) -> Column:
    """Parse a log timestamp as UTC, ignoring its offset. Returns null if it is invalid."""
    local_time = substring_index(log_time, " ", 1)
    return when(
        local_time.rlike(_LOG_TIME_PATTERN),
        try_to_timestamp(local_time, lit(_LOG_TIME_FORMAT)),
    )


def zone_offset_seconds(log_time: Column) -> Column:
    """Return a log timestamp's UTC offset in seconds, or null if it is missing or invalid."""
    sign = when(substring(log_time, -5, 1) == "-", -1).otherwise(1)
    hours = substring(log_time, -4, 2).try_cast("int")
    minutes = substring(log_time, -2, 2).try_cast("int")
    return when(
        log_time.rlike(_ZONE_OFFSET_PATTERN),
        sign * (hours * HOUR_S + minutes * MINUTE_S),
    )
