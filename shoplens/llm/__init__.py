"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator with its own interface; ``queries`` applies the
operators to the corpus tables under a base folder. The rest of the library
does not import this package.
"""
