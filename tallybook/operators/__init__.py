"""Ledger business rules implemented as DataFrame transformations."""
