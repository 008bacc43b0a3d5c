"""Relational operators of the reconciliation: linking, pairing, backfill, repair, reports."""
