"""Local guids: ``<19-character prefix><agent>://<key>?<query>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewsync.config import GUID_PREFIX_LENGTH

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only, so ids compare ignoring ASCII case."""
    return F.translate(_col(c), _UPPER, _LOWER)


def guid_agent(guid) -> Column:
    """Text before the first ``//`` minus the fixed prefix, lower-cased; NULL without ``//``."""
    g = _col(guid)
    before = F.substring_index(g, "//", 1)
    return F.when(F.instr(g, "//") > 0, F.lower(F.substring(before, GUID_PREFIX_LENGTH + 1, 1 << 30)))


def guid_key(guid) -> Column:
    """Text after the first ``//`` up to the first ``?`` (or the end), case kept."""
    g = _col(guid)
    pos = F.instr(g, "//")
    after = F.substr(g, pos + F.lit(2))
    return F.when(pos > 0, F.substring_index(after, "?", 1))


def guid_has_query(guid) -> Column:
    """True when the guid carries a ``?`` query tail; NULL for a NULL guid."""
    return F.instr(_col(guid), "?") > 0


def parse_guid(guid="guid") -> list[Column]:
    """The three parsed parts as named columns."""
    return [guid_agent(guid).alias("agent"), guid_key(guid).alias("key"),
            guid_has_query(guid).alias("has_query")]
