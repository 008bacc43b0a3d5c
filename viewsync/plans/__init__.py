"""Named jobs over a data folder: one function per report or reconciliation step."""
