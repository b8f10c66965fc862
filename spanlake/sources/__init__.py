"""Readers and writers: table folders, typed CSV, source trees, staged publishing."""
