"""DataFrame-to-DataFrame operators: repair, checks, sampling, faults,
templates, metrics and ordered per-case computations."""
