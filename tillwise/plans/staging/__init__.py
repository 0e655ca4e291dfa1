"""The staging layer: standardizes raw column names and drops rows with missing identifiers."""
