"""DataFrame-to-DataFrame building blocks.

Every operator is a plain function of DataFrames (and parameters) that returns a
lazy DataFrame, so Catalyst sees whole pipelines and can prune, push down and
pick join strategies.
"""
