"""PII detection using fixed patterns, plus a character-level tagger for entities they miss."""
