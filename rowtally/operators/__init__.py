"""DataFrame transformations: the joins, aggregations and sorts used to compare tables."""
