"""tidemark: a Spark-native medallion store for an online shop.

Raw CSV batches land in an append-only bronze log with lineage, are typed,
reduced to the latest version per business key, checked against declared
quality rules (rejects go to a quarantine), upserted into current-state
(silver) tables behind high-water marks, and summarised into reporting
(gold) tables. Every step is a DataFrame transform on Spark built-ins.
"""

__version__ = "0.1.0"
