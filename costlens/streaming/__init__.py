"""Continuous variants: monthly totals kept current and imports run as files land."""
