"""Sources and sinks: Parquet tables, landing of raw workbook and CSV exports, stored scenarios."""
