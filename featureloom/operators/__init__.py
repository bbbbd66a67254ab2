"""Operations on DataFrames.

Stateless operations are functions that take a DataFrame and column names. Those that learn from
data are classes: ``fit`` trains on one DataFrame and returns a model whose ``transform`` can be
applied to any DataFrame.
"""
