"""End-to-end jobs that build a warehouse, reports or chart tables from a folder of CSV exports."""
