"""Readers of landed feeds and CSV landing folders."""
