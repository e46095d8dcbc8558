"""Jobs that load and modify tables while enforcing key constraints and business rules."""
