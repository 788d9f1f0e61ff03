"""canopy: Spark DataFrame jobs for preparing, labelling and evaluating
multi-label image collections.

The package is organised by role:

- ``canopy.sources``   - table readers with declared schemas and the stores
  that persist pools, snapshots, manifests, splits and reports.
- ``canopy.functions`` - column expressions (label parsing, vector math,
  PNG decoding helpers for pixel jobs).
- ``canopy.operators`` - DataFrame -> DataFrame operators (splits, pools,
  regions, scoring, metrics, profiles, quality checks, pixel jobs).
- ``canopy.plans``     - whole jobs that read the input tables and compose the
  operators, with the writes each job owns.
- ``canopy.streaming`` - Structured Streaming versions of the catalog, score
  and image feeds.
"""

__all__ = ["session"]
