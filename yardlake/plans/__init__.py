"""Warehouse table definitions and the pure transformations that build them."""
