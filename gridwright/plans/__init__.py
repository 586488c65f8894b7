"""Warehouse jobs and the named queries built on them; every query takes (spark, data_dir)."""
