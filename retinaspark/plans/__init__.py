"""End-to-end jobs. Each job is a function of (spark, data_dir) returning a DataFrame."""
