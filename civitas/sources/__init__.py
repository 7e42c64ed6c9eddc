"""Readers for the input tables and writers for the outputs."""

from civitas.sources.delimited import CENSUS_HEADER, parse_delimited_lines, read_delimited
from civitas.sources.files import read_csv_back, read_parquet_back, write_csv, write_parquet
from civitas.sources.tables import read_lines, read_table, stream_table, table_path

__all__ = [
    "CENSUS_HEADER", "parse_delimited_lines", "read_csv_back", "read_delimited",
    "read_lines", "read_parquet_back", "read_table", "stream_table", "table_path",
    "write_csv", "write_parquet",
]
