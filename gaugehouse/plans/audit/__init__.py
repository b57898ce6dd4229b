"""Audit reports on the message history that is lost when loads overwrite rows."""
