"""Byte-level BPE tokenization: encode text to token ids and decode it back."""
