"""Reusable relational building blocks: current feed state, season windows."""
