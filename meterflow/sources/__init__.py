"""Readers and writers for captured tables, text files, serving tables and the keyed log."""
