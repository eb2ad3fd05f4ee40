"""DataFrame-to-DataFrame operators: returns, metrics, ranking, roster, reports."""
