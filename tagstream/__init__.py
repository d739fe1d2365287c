"""tagstream: league-tag and search analytics over social posts, on Spark.

Statuses land as files; the ingest job keeps those carrying a tracked league
tag and publishes them as JSON envelope messages to a topic; replays of the
topic are decoded, flattened and ranked into leaderboards; a term search over
the statuses ranks the authors' time zones.  Every step is a DataFrame
transformation, shared by batch and streaming queries.

Layout:

* ``functions``  column expressions (tags, envelopes, payload checks, dates);
* ``operators``  DataFrame transformations (filters, tables, ranking, search,
  envelope encode/decode, feed parsing, delivery audits);
* ``sources``    readers and writers of statuses, topic logs and text;
* ``streaming``  the ingest job, consumers and run control;
* ``plans``      end-to-end jobs, one function per report.
"""

__version__ = "0.1.0"
