"""Text tokenization, decoding and compact storage of token ids."""
