"""Domain-agnostic DataFrame operators: checks, ranks, quantiles and joins."""
