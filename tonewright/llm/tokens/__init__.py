"""Text tokenisation and token id storage."""
