"""Readers and writers: declared table schemas, the event log store, exports."""
