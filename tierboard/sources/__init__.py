"""Readers and writers: landed tables, statement XML, form JSON, yield HTML, CSV."""
