"""Table jobs, domain refreshes and migration reports."""
