"""Read inputs, decode messages and API pages, and write tables."""
