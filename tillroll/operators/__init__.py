"""Reusable DataFrame transformations with no shop-specific business logic."""
