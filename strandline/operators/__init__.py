"""DataFrame -> DataFrame building blocks, one module per processing area."""
