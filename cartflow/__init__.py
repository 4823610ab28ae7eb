"""cartflow: land JSON shop events into a partitioned events table with Spark.

Start here:

* ``cartflow.plans.landing.land_messages`` - batch landing of a topic into a table and quarantine;
* ``cartflow.streaming.pipeline.start_pipeline`` - the same as Structured Streaming queries;
* ``cartflow.plans.publishing.publish`` - the ingest endpoint's validation and publishing;
* ``cartflow.plans.audits`` - counts, inventories and audits over the topic and the table;
* ``python -m cartflow --help`` - the command line.
"""

__version__ = "0.1.0"
