"""Reusable DataFrame operators of the billing reports."""
