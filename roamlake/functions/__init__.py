"""Column expressions. Arguments are column names, which may be nested (``previous.lat``)."""
