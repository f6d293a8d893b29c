"""Shared storage: filesystem helpers and scratch tables that truncate a job's lineage."""
