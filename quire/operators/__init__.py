"""Relational steps: counting, ordering, joining, cell tables, offsets and sketches."""
