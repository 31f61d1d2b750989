"""Relational building blocks of the trainer: reshaping, products, scoring, updates."""
