"""Source table readers and restart-safe output writers."""
