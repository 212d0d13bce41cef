"""Table operators: DataFrame -> DataFrame functions with parameters for columns and constants."""
