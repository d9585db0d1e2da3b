"""Readers and writers: trip files, the zone lookup, the event topic, tables."""
