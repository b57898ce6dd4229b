"""Data quality tests for warehouse keys, with reports and repairs for the failing rows."""
