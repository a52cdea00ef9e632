"""Import, audit and analyse fixed-width medical bill extracts with PySpark."""
