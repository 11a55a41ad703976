"""feedlab: Spark jobs for messy delimited feeds, retail transactions and support-chat streams.

The library is a set of DataFrame -> DataFrame operators (``feedlab.operators``), column
expressions (``feedlab.functions``), readers and writers (``feedlab.sources``,
``feedlab.sinks``), Structured Streaming jobs (``feedlab.streaming``) and end-to-end
jobs over the raw line tables (``feedlab.plans``).
"""

__version__ = "0.1.0"
