"""Default values shared by jobs across business areas."""

from datetime import datetime

# Batch jobs take `as_of` instead of reading the wall clock, so reruns and backfills are reproducible.
AS_OF = datetime(2026, 6, 30, 12, 0)
