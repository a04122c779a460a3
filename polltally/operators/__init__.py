"""DataFrame operators: counts, ranks, joins, orderings, page handling, sketches."""
