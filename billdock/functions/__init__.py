"""Column expressions for cleaning and converting extract fields, without Python UDFs."""
