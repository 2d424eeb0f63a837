"""Readers and writers: raw tables, stored tables, CSV files, documents and scratch space."""
