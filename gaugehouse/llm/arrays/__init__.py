"""NumPy primitives for vectorized processing of text batches as flat arrays."""
