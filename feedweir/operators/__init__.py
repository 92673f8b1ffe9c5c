"""Feed-agnostic DataFrame transformations that write no output."""
