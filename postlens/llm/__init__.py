"""Operators for preparing language-model training data.

One module per operator; ``queries`` applies each of them to the tables of a
folder. Nothing else in the library imports this package.
"""
