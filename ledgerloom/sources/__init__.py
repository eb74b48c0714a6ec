"""Readers and writers for landed extracts, warehouse tables and relational databases."""

from ledgerloom.sources.csv import read_extract_csv
from ledgerloom.sources.jdbc import copy_to_jdbc, read_jdbc, write_jdbc
from ledgerloom.sources.tables import read_folder_table, read_folder_tables

__all__ = [
    "copy_to_jdbc",
    "read_extract_csv",
    "read_folder_table",
    "read_folder_tables",
    "read_jdbc",
    "write_jdbc",
]
