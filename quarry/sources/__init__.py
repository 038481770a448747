"""Readers and writers: stored tables, XML dumps, flow CSV and exports."""
