"""Input table readers and storage for the tables, logs and models that jobs maintain."""
