"""Multi-step workflows that take DataFrames and write tables: loading, modelling and publishing."""
