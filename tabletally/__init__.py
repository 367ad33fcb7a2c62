"""tabletally: daily point-of-sale and customer-feedback reports as Spark DataFrame functions.

Subpackages: ``functions`` (column expressions), ``sources`` (typed inputs and
spreadsheet ingest), ``operators`` (daily figures), ``plans`` (composite
reports and ready-to-run jobs), ``sinks`` (stored report tables) and
``streaming`` (incremental upkeep).
"""

__version__ = "0.1.0"
