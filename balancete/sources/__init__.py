"""Readers for input tables, landing directories, archives, workbooks, listings and CSV exports."""
