"""Readers for landed raw tables and flatteners for documents and inventories."""
