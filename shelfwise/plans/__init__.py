"""Jobs: compositions of sources and operators that a scheduler runs by name."""
