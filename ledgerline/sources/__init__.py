"""Sources and sinks: message logs (Kafka or log-record files) and Parquet tables."""

from ledgerline.sources.log import as_log_records, read_log, start_log_stream, write_log
from ledgerline.sources.tables import (
    read_back,
    read_table,
    start_console_preview,
    start_table_stream,
    table_path,
    write_partitioned,
)

__all__ = [
    "as_log_records",
    "read_back",
    "read_log",
    "read_table",
    "start_console_preview",
    "start_log_stream",
    "start_table_stream",
    "table_path",
    "write_log",
    "write_partitioned",
]
