"""Bronze inputs and outputs: Parquet tables, CSV and spreadsheet files, catalog tables."""
