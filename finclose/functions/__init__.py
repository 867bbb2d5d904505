"""Column expressions for money, fiscal periods, accounts and ageing, using Spark built-in functions."""
