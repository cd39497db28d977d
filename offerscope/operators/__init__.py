"""Relational operators over the offer catalog and request tables."""
