"""Reusable relational building blocks: pairing, keep-last, distributions, shares and tails."""
