"""Table-agnostic DataFrame operators. None processes an unbounded group in a single task."""
