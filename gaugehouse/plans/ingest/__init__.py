"""Ingest fetched API pages into messages and facts, and report on fetcher activity."""
