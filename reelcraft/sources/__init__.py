"""Readers and writers: stored Parquet tables, messy CSV and raw log files."""

from reelcraft.sources.tables import read_table
from reelcraft.sources.files import scan_csv, scan_parquet, sink_csv, sink_parquet
from reelcraft.sources.text import scan_text, decode_log_files

__all__ = ["read_table", "scan_csv", "scan_parquet", "sink_csv", "sink_parquet",
           "scan_text", "decode_log_files"]
