"""stormlink: link timestamped departures to nearby weather events and model the delay they cause.

The package is organised by layer:

* ``stormlink.functions`` - column expressions (parsing, codes, vocabularies, hashing, text formats);
* ``stormlink.sources``   - readers and writers for the raw and derived tables;
* ``stormlink.operators`` - reusable DataFrame operators (nearest-time join, global positions,
  sampling, regression moments and solvers, metrics, encoders);
* ``stormlink.plans``     - the jobs a data team runs, each a function of ``(spark, folder)``;
* ``stormlink.streaming`` - Structured Streaming versions of the ingest and matching jobs.
"""

__version__ = "0.1.0"
