"""Graph and text operators over DataFrames."""
