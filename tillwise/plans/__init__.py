"""Batch jobs. Each reads tables, applies operators and atomically publishes its results to a warehouse.

An interrupted job publishes nothing, and every job is safe to rerun.
"""
