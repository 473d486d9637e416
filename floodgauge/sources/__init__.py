"""Readers and writers: tables, log files, event files, topics and stored results."""
