"""Learners that are trained on, and applied to, distributed frames."""
