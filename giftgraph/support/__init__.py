"""Shared Spark utilities for sessions, intermediate tables, iteration and joins."""
