"""Jobs built from the operators: each reads tables by logical name and returns DataFrames."""
