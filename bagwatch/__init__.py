"""bagwatch: archive fixity auditing on Spark.

Bags are directories holding a ``data/`` payload in an object store.  The
library inventories stored objects, groups them into bags, snapshots each
bag's sizes and checksums into an append-only ledger, writes a checksum
manifest into every bag, and answers questions about the ledger: what the
archive holds now, what changed between runs, and where integrity is in
doubt.  Everything is expressed as DataFrame transformations so that Spark
plans, partitions and shuffles the work.
"""

__all__ = ["schemas"]
