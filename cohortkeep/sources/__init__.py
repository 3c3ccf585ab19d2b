"""Readers for landed tables and raw files, and writers whose output survives an interrupted run."""
