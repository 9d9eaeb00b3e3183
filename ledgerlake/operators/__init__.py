"""Distributed operators the pipeline composes: ordering, dedup, document shredding, graphs."""
