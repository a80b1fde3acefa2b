"""DataFrame operators: trade parsing, windows, lateness, results, history and analytics."""
