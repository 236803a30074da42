"""DataFrame-to-DataFrame operators: preparation, reconciliation, history and reports."""
