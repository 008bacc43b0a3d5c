"""Parameters shared by the reconciliation operators."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The media server's wall-clock zone; remote times are converted into it.
DEFAULT_TZ = "America/New_York"
# Library sections that are reconciled (1 movies, 2 shows).
RECONCILED_SECTIONS = (1, 2)
# Item types that are staged (1 movie, 4 episode).
STAGED_TYPES = (1, 4)
# Agents whose keys link to remote ids, as they appear after the 19-character guid prefix.
LINKABLE_AGENTS = ("imdb:", "themoviedb:", "thetvdb:")
# Length of the fixed guid prefix before the agent name.
GUID_PREFIX_LENGTH = 19
# Default time stamped on rows a run inserts.
DEFAULT_RUN_TS = dt.datetime(2025, 2, 1, 0, 0, 0)


@dataclass(frozen=True)
class ReconcileConfig:
    """Knobs of one reconciliation run."""

    tz: str = DEFAULT_TZ
    run_ts: dt.datetime = DEFAULT_RUN_TS
    sections: tuple[int, ...] = RECONCILED_SECTIONS
    types: tuple[int, ...] = STAGED_TYPES
    #: Accounts to reconcile; None means all.
    accounts: tuple[int, ...] | None = None
    extra: dict = field(default_factory=dict)
