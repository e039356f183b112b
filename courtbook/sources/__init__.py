"""Readers of the stored tables and pages, and writers of the job outputs."""
