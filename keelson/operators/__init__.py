"""DataFrame-to-DataFrame operators: histories, messages, counters, cells and audits."""
