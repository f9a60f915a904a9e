"""DataFrame operators: filters, profiles, splits, evaluation and graph jobs."""
