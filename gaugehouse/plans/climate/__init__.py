"""Exact reports on temperatures and stations."""
