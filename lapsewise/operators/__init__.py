"""Table-level operators built from DataFrame and MLlib APIs."""
