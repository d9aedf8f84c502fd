"""Column builders: time features, grid geometry, request parsing and the network forward pass."""
