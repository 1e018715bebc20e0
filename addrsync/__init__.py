"""addrsync: a PySpark engine for versioned, hierarchical address registries.

The registry is a forest of objects (regions, places, buildings, apartments, rooms,
land plots, parking places) with versioned entity rows and parent edges. This
package ingests release archives into typed, region-partitioned tables, keeps
them current from full snapshots and ordered deltas, walks the hierarchy,
formats addresses, builds weighted search tokens and publishes territory marts.

Every operator is a plain function from DataFrames to DataFrames, so Catalyst
plans the whole job; only the hierarchy walk needs a driver-side loop, and it
runs one distributed join per tree level.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
