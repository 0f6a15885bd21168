"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to DataFrames.
``queries`` applies the operators to a folder of tables with production settings.
"""
