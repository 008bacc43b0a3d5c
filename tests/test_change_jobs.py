"""What whole runs change: applied change lists yield the run's tables, and later runs keep what is stored."""

from __future__ import annotations

import pytest

from viewsync.functions import format_time
from viewsync.plans import model_jobs


def _text(df, *columns):
    return df.select("id", "account_id", "guid", *[format_time(c).alias(c) if c.endswith("_at") else c for c in columns])


def test_suggested_guids_are_complete(spark, odd):
    rows = model_jobs.guid_repair_suggestions(spark, odd).collect()
    assert {r.source for r in rows} == {"show_siblings", "remote_title"}
    assert all(r.suggested_guid.count("://") == 1 and "?" in r.suggested_guid for r in rows)
    assert len({r.local_id for r in rows}) == len(rows)
