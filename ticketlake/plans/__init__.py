"""Batch ETL jobs. All are idempotent except the export."""
