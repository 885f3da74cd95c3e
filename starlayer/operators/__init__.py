"""DataFrame-in, DataFrame-out building blocks of the export warehouse."""
