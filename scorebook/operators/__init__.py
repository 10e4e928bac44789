"""Generic DataFrame operators, parameterized by column name, with no baseball-specific logic."""
