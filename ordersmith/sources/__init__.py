"""Readers and writers: landed tables, importer logs, workbooks, JDBC and batch sinks."""
