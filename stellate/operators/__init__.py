"""DataFrame operators: type-2 history, keys, joins, cleaning, quality checks, sessions and graphs."""
