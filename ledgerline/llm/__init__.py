"""Operators for preparing language-model training text as Spark jobs.

Each module holds one operator with its own parameters and full output; ``queries``
applies them to the tables of a folder and reduces the output to digests.
"""
