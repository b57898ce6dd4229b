"""Gap detection, backfill planning and fallback values for missing measurements."""
