"""Readers and writers: landed offer documents, captured pages, the catalog store."""
