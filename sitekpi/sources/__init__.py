"""Readers and writers: warehouse tables, inbox files, timecard exports, CSV and report files."""
