"""Readers and writers: stored tables, snapshots, CSV, JSON and report files."""
