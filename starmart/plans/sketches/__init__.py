"""Bounded-memory estimates and samples over the crime feed."""
