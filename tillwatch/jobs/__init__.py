"""Jobs that take batch or streaming DataFrames and their target tables. Run them with ``python -m tillwatch``."""
