"""Search keys that find remote titles inside local guids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _s(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def join_parts(*parts) -> Column:
    """``a/b/c`` in decimal; any NULL part makes the result NULL (``concat``, not ``concat_ws``)."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("/"))
        pieces.append(_s(p))
    return F.concat(*pieces)


def movie_key(agent: str, movie_id) -> Column:
    """``<agent>://<id>?`` as searched in catalog guids."""
    return F.concat(F.lit(f"{agent}://"), _s(movie_id), F.lit("?"))


def episode_key(agent: str, show_id, season, episode) -> Column:
    """``<agent>://<show>/<season>/<episode>?``."""
    return F.concat(F.lit(f"{agent}://"), join_parts(show_id, season, episode), F.lit("?"))
