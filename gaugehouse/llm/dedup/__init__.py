"""Corpus deduplication: detect and remove near-duplicate documents and boilerplate lines."""
