"""Sources and sinks: raw extracts, layer tables and exports."""

from lendsight.sources.csv_files import read_csv_extract, write_csv_extract
from lendsight.sources.tables import ingest_csv, read_raw, read_raw_tables, scan_table

__all__ = [
    "ingest_csv",
    "read_csv_extract",
    "read_raw",
    "read_raw_tables",
    "scan_table",
    "write_csv_extract",
]
