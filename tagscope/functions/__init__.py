"""Column expressions. They read no data and run no jobs."""
