"""Idempotent batch jobs. Rerunning one after an interruption at any point gives the same outputs.

Each job writes to fixed names in an output directory. It replaces a table by publishing a new
version, so readers never see partial results and nothing from an earlier run is deleted.
"""
