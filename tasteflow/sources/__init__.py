"""Readers and writers: typed tables, delimited text, fixed-width logs, attribute sidecars."""
