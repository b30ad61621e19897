"""DataFrame operators: staging, models and marts, quality checks, reports, sketches, learned models."""
