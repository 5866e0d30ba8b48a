"""graphloom: graph analytics on Spark DataFrames.

PageRank over link lists, connected components by label propagation
(joins), by message passing and by star contraction, reconciliation of
component labelings, and the batch and streaming jobs built from them.
Every operator maps DataFrames to DataFrames; iterative ones keep their
rounds in the shared checkpoint folder so they can resume after a stop.
"""

__version__ = "0.1.0"
