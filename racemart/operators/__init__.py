"""DataFrame operators: joins, filters, marts, aggregations and quality checks."""
