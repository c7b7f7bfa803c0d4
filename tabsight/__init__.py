"""tabsight: table profiling and insight engine on Spark.

Given any Spark table (or a batch of tables, or stored row records of many
uploaded datasets) it infers each column's type and analytical role, measures
missingness, duplicates, distributions, outliers and correlations, scores data
quality, derives ready-to-plot chart datasets, and emits ranked,
evidence-backed findings and report sections -- all as ordinary DataFrames
planned by Catalyst.

Layout:
  functions/  column expressions (missing test, text form, parsers, names)
  sources/    readers and writers (tables, uploads, stored records, sinks)
  operators/  DataFrame -> DataFrame building blocks (stats, roles, charts,
              insights, report text, rewrite grounding, approximations)
  plans/      end-to-end jobs that read tables from a folder
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
