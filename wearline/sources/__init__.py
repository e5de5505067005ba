"""Readers and writers for logs, tables and reports."""
