"""Job entry points that take input and output paths, and incrementally maintained tables."""
