"""Experiment definitions, variant assignment, diagnostics and statistical analysis."""
