"""Readers of landed trip files and the append-only trip store."""
