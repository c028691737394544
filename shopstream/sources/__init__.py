"""Readers: the shop's stored tables, CSV files and the live message feed."""
