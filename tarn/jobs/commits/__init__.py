"""Reports and maintenance plans based on the warehouse-wide commit log."""
