"""Schemas for the feed, the normalized warehouse and the denormalized reporting tables (books)."""
