"""Readers for stored tables, text feeds and OBJ mesh files."""
