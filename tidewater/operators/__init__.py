"""Reusable DataFrame transforms (``DataFrame -> DataFrame``) that chain with ``df.transform``."""
