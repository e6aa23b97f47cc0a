"""Reusable distributed operators that Spark has no single built-in for.

- ``ordered``: skew-safe ranks, running totals and previous values within a key.
- ``components``: connected components of records linked through shared keys.
- ``allocation``: all-or-nothing, arrival-ordered allocation of stock to documents.
- ``sampling``: exact-size random samples per stratum.
- ``sketches``: bounded-memory heavy hitters for streams.
"""
