"""Jobs that modify stored tables. Each either completes or raises, and documents its behavior on rerun."""
