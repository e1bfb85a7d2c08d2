"""Operators for preparing text corpora for language-model training.

Unless documented otherwise, all operators treat null text as empty and decode invalid UTF-8 as
U+FFFD. Operators that add columns preserve every input row and column, but overwrite existing
columns of the same name. Empty input produces empty output.
"""
