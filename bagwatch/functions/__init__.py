"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation, except the CRC-32C digest,
which Spark lacks and which runs as an Arrow-batched pandas UDF.
"""
