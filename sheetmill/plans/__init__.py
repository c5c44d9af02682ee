"""Batch jobs. Each composes operators, writes its tables and is safe to rerun."""
