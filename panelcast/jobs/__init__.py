"""End-to-end jobs. They run actions and write tables, and any of them can be rerun after a stop."""
