"""I/O for input folders, warehouse tables, flat file output and scratch storage."""
