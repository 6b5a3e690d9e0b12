"""Readers and writers for the storage formats of events, spend and results."""
