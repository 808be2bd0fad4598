"""Readers for input feeds and storage for results."""
