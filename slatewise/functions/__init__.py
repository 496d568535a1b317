"""Column expressions for use in any ``select`` or ``agg``, on batch or streaming DataFrames."""
