"""Operators: ordered upserts, as-of matching, checks, deletes and graph walks."""
