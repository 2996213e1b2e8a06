"""Readers and writers for raw exports, typed tables and saved training sets."""
