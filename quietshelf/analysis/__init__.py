"""Build statistics, the master dataset, reports and dashboard feeds from cleaned data."""
