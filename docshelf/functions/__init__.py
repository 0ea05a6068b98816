"""Column-level building blocks: analyzers, search predicates, JSON, dates, globs and geo values."""
