"""Row-level expression helpers implemented entirely with Spark built-in functions."""
