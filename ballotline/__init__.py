"""ballotline: ballot analytics over an ordered request log, on Spark.

The service this library models gives every sender one vote that can never be
changed.  Its behaviour is a fold over an ordered log of requests; every
function here computes one part of that fold for a whole log at once with
DataFrame operations, so the work partitions across a cluster instead of
running one request at a time.

Subpackages:

* ``sources``   - readers and writers for the log, roster, ballots and notices
* ``functions`` - Column expressions: hex and UTF-8 codecs, JSON command
  parsing, JSON reply rendering
* ``operators`` - table-level operators: command routing, ballots, tallies,
  audits and activity reports
* ``plans``     - whole jobs: replies, replay from empty or stored state,
  epoch-by-epoch replay with commit markers
* ``streaming`` - Structured Streaming versions of the replay and its parts
"""

__version__ = "0.1.0"
