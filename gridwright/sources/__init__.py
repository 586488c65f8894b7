"""Readers and writers: raw tables, API pages, indicator files, workbooks, loads and JDBC."""
