"""Column transformations. All are native Spark expressions and safe under ANSI mode."""
