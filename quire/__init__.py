"""quire: word-count, join, wide-column and message-log jobs expressed as Spark plans.

Every job is a function over DataFrames. Sources turn files, tables and logs into
DataFrames, ``functions`` builds column expressions, ``operators`` holds the relational
steps, ``sinks`` writes results and table snapshots, ``streaming`` runs the same steps
over Structured Streaming, and ``plans`` wires them into runnable jobs that take the
folder of input tables.
"""

__all__ = ["functions", "operators", "plans", "session", "sinks", "sources", "streaming"]
