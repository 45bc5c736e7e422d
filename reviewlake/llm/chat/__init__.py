"""Convert conversation logs into well-formed chat transcripts."""
