"""Generic operators over DataFrames and catalog tables; they know no column names."""
