"""Readers of landed and stored tables, and the stored bar and mart tables."""
