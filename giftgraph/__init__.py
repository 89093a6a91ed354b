"""Graph analytics on Spark DataFrames for campaign donation networks."""

from giftgraph.graph import Graph

__all__ = ["Graph"]
