"""Preparation of training text: near-duplicate and repeat removal, quality
rules and models, secret and licence scans, tokenising, packing and web archives.

Operators take DataFrames and explicit parameters; `queries` applies each one
to the tables of a folder.  Intermediate tables go to the shared folder named
by `spark.checkpoint.dir`, so a lost executor costs only its running tasks.
"""
