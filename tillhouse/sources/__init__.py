"""Readers and writers: drop folders, pushed payloads, the JSON archive and the table store."""
