"""Timesheet ingestion on Spark: from uploaded PDFs to flat files, a ledger and hour reports."""

__version__ = "0.1.0"
