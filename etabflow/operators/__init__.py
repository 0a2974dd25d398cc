"""DataFrame operators: schema tidying, filters, dedupe, lookups, ranking, graphs."""
