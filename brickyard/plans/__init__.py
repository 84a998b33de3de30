"""Warehouse jobs: raw load, cleaning, star schema, checks, reports and runnable entry functions."""
