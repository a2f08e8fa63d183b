"""Skew-resistant query plan patterns that stay balanced when one key holds a large share of the rows."""
