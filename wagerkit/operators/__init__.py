"""Relational building blocks: filters, projections, summaries, quality checks and merges."""
