"""Continuous versions of the landing jobs, built on Structured Streaming.

Extract files land in a folder; each job reads them as a file stream with an explicit schema,
keeps its progress and state in a checkpoint folder, and writes through a sink that is
exactly-once on restart. Nothing is dropped for lateness: deduplication state is kept for
every key ever seen.
"""

from ledgerloom.streaming.jobs import (
    arrival_profile_stream,
    clean_records_stream,
    extract_stream,
    first_arrival_stream,
    ingest_stream,
    read_first_arrivals,
    read_totals,
    yearly_payroll_stream,
)

__all__ = [
    "arrival_profile_stream",
    "clean_records_stream",
    "extract_stream",
    "first_arrival_stream",
    "ingest_stream",
    "read_first_arrivals",
    "read_totals",
    "yearly_payroll_stream",
]
