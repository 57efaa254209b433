"""Readers and writers: the clinical tables, file folders, JDBC and sinks."""
