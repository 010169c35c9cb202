"""adpulse: impression and click analytics on Spark.

Composable DataFrame functions that decode ad-serving message logs, remove
redeliveries, attribute clicks to impressions under configurable validity
windows, and count clicks per ad, in batch and in Structured Streaming.

Subpackages:

* ``functions`` - column expressions (strict JSON payload parsing, time helpers)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``sources``   - reading message tables and topic transports
* ``streaming`` - long-running jobs with watermarks and checkpoints
* ``plans``     - ready-made jobs over a folder of message tables
"""

import sys

from pyspark import cloudpickle

from adpulse.config import Policy, Topics

# Functions of this package that run on executors (Pandas functions of the
# stateful and hot-id paths) are shipped with their code, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


__all__ = ["Policy", "Topics"]
