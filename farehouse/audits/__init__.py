"""Read-only data quality reports on deliveries and the staging, quarantine and fact tables."""
