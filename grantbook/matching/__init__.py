"""Entity resolution for organisations, projects and places across different ids, names and descriptions."""
