"""Readers for text files, stored tables and logs from previous runs."""
