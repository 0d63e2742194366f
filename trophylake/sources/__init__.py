"""Storage and network I/O."""
