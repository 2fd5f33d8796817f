"""Readers and writers: trip tables, raw CSV lines, the lake, files, JDBC, topics."""
