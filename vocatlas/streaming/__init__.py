"""Results kept current as source rows arrive."""
