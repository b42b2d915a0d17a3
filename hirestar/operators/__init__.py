"""Generic set-based operators over DataFrames."""
