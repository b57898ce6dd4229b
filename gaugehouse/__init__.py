"""A PySpark warehouse for daily weather observations.

Fetched API pages are published as messages, ingested into a raw landing table, and loaded into
dimensions, facts and a temperature table. Days that are still missing drive the next fetch.
"""

__version__ = "0.1.0"
