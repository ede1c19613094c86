"""The named jobs: each reads its input, composes operators and returns a DataFrame."""
