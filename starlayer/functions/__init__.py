"""Column-level functions: lenient casts, response-body parsing, calendar arithmetic, text forms."""
