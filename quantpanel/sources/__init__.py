"""Typed readers of the raw tables and the ingest operators built on them."""
