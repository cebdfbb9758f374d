"""Pure-Python reference implementations and synthetic data for testing the library."""
