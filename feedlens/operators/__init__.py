"""DataFrame operators: each takes logs (or derived frames) and returns a DataFrame."""
