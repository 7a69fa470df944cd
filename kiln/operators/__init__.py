"""DataFrame → DataFrame building blocks, one module per domain."""
