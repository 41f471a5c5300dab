"""playmart: a Spark-native warehouse for music-listening data.

Raw app events and a song catalog are staged, turned into a star schema
(one song-play fact and user, song, artist and time dimensions) and
reported on. Every transform is a lazy DataFrame -> DataFrame function so
that Catalyst plans the whole job; I/O lives in ``sources`` and ``plans``.

Layout:

* ``functions`` - column expressions (time parts, text normalisation, user
  agent platform, JSON value rules).
* ``sources``   - table readers and the raw JSON loaders (strict and with a
  quarantine).
* ``operators`` - pure DataFrame transforms: star schema, reports, listener
  analytics, catalog audits, sketches, graph and model scoring.
* ``plans``     - jobs that read inputs, run operators and write tables: the
  warehouse lifecycle, ETL, incremental and resumable loads, upserts.
* ``streaming`` - Structured Streaming versions of the fact and of the live
  reports.
"""

__all__ = ["schemas"]
