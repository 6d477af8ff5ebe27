"""feedlake: social-post publishing, message archiving, word counting and
web-session analytics as Spark DataFrame jobs.

Subpackages:

* ``functions`` - Column-level building blocks (tokenizers, payload codecs,
  generators, window labels, session features).
* ``sources`` / ``sinks`` - readers and writers at the edges of a job.
* ``operators`` - DataFrame -> DataFrame transformations (counts, checks,
  archive merges, the purchase model).
* ``streaming`` - Structured Streaming jobs over message topics.
* ``plans`` - end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
