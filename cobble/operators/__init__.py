"""Relational building blocks: statistics, relative filters, ranking, grids, sketches."""
