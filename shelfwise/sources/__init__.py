"""Readers for the sales tables, the CSV drop-file parser and the layer store."""
