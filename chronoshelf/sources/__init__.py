"""Readers and writers for catalog tables, folder tables, databases, workbooks, CSV and scripts."""
