"""Column-level building blocks: time parsing and typed JSON field checks."""
