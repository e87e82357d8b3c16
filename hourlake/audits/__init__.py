"""Read-only audits of export progress and log data quality."""
