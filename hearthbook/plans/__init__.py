"""Batch reports on the insurance portfolio. Each ``x_sql`` module reimplements ``x`` in DuckDB SQL for tests."""
