"""DataFrame transformations for examples, splits, scoring, metrics and quality gates."""
