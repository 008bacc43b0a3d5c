"""Scans, landed-page decoding, ingest and snapshot sinks."""
