"""Sources and sinks: published tables, CSV files, workbooks and relational databases."""
