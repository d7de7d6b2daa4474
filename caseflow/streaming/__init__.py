"""Tables kept current as records arrive."""
