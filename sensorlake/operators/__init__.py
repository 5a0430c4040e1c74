"""DataFrame operators: relational, sets, sampling, text, messages, readings, regression and snapshots."""
