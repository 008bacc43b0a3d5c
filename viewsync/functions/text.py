"""Text sentinels of the remote service."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_sentinel(c) -> Column:
    """The exact text ``None`` means a missing id."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit("None"))
