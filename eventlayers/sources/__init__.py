"""Sources: stored tables by name, and the landing folder as batch or stream."""
