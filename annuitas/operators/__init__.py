"""DataFrame -> DataFrame operators. Each takes already-loaded frames and returns a lazy plan."""
