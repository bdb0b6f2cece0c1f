"""Column-level building blocks: the log grammar, calendar helpers and keys."""
