"""tidepool: sensor monitoring, shop hot-item rankings and word counts as Spark jobs.

The package is organised by role:

* ``sources``   - declared-schema readers for tables, files, message topics and databases
* ``functions`` - Column expressions (tokenising, strict number parsing, text formats)
* ``operators`` - DataFrame -> DataFrame building blocks (parsing, routing, keyed scans,
  windows, rankings, watermark audits, sketches, changelogs)
* ``sinks``     - delivery to CSV folders, databases, key-value hashes and search indexes
* ``streaming`` - Structured Streaming forms of the jobs, with checkpoints and keyed state
* ``plans``     - the end-to-end jobs, each a function of (spark, data_dir)
* ``session``   - the session builder, the shared work folder and shuffle sizing
* ``schemas``   - declared schemas of the tables the jobs read and write
* ``cli``       - ``python -m tidepool.cli <job> --data <folder>`` runs one job
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
