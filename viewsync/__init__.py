"""viewsync: reconcile two logs of the same viewing events with Spark.

The *remote* log is the authoritative watch history landed from a web service;
the *local* log is a media server's play log that gets repaired. Every operator
takes and returns DataFrames, so the whole reconciliation is one lazily planned
Spark job per step and scales with the number of accounts and plays.
"""

from viewsync.config import ReconcileConfig

__all__ = ["ReconcileConfig"]
