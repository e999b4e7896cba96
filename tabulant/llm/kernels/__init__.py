"""Kernels for the corpus operators, each running within a task on a bounded amount of data."""
