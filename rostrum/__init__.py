"""Clean, profile and analyse the entries of a multi-sport competition on Spark."""

__version__ = "0.1.0"
