"""viewpulse: Spark jobs and DataFrame transforms for banner-view logs.

For each ad network, campaign and minute: how many banner views started, and
how long did they last on average?  Subpackages:

* ``functions``: column expressions (decoding, JSON reading, labels, durations);
* ``operators``: DataFrame -> DataFrame steps (classify, enrich, report, audit, lateness);
* ``sources`` / ``sinks``: readers and writers of the landed feed and the report folder;
* ``streaming``: the Structured Streaming jobs;
* ``plans``: runnable jobs of ``(spark, folder)``.
"""
