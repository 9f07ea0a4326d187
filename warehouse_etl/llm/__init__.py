"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and the job that applies it to a folder
of landed tables. Inputs may hold nulls, empty and very long texts, repeated rows and extra
columns; the defined results are stated in each operator's docstring.
"""
