"""DataFrame transforms, one module per corpus stage."""
