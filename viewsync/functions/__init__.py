"""Scalar Column functions: guid parsing, search keys, time handling, sentinels.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
codegen; none is a Python UDF.
"""

from viewsync.functions.guid import ascii_lower, guid_agent, guid_has_query, guid_key, parse_guid
from viewsync.functions.keys import episode_key, join_parts, movie_key
from viewsync.functions.text import null_sentinel
from viewsync.functions.time import (format_time, instant_seconds, ntz_literal, parse_watched_at,
                                     time_diff, to_local_time, wall_seconds, watched_at_is_valid)

__all__ = [
    "ascii_lower", "guid_agent", "guid_has_query", "guid_key", "parse_guid",
    "episode_key", "join_parts", "movie_key", "null_sentinel",
    "format_time", "instant_seconds", "ntz_literal", "parse_watched_at", "time_diff",
    "to_local_time", "wall_seconds", "watched_at_is_valid",
]
