"""Reference implementations that compute expected query results in plain Python, independently of the library."""
