"""Column expressions for dates and timestamps, predicates, labels and workflow rules."""
