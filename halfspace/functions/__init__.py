"""Row-level expressions for tokens, sparse vectors, predictions, losses and metrics."""
