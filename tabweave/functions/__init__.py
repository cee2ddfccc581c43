"""Column expressions. Functions that reference their input repeatedly take a column name to avoid recomputing it."""
