"""Column builders for the cleaning rules: text, numbers, dates and file names."""
