"""Readers and writers for CSV objects, staging folders, text files and word counts."""
