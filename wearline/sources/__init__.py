"""Readers and writers: raw text, scoring requests, report files and stored tables."""
