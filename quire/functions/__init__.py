"""Column expressions: tokenizers, text decoding, digests, number and time parsing."""
