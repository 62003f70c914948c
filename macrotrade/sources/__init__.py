"""Readers: landed tables, rate payloads, HTML pages, workbooks and seed CSV files."""
