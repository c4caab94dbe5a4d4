"""Reusable DataFrame transformations: star schema tables and skew-resistant primitives."""
