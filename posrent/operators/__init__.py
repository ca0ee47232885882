"""Relational operators of the lease billing domain, one module per concern."""
