"""meteolake: a PySpark weather lake.

Raw API payloads and history documents are refined into typed, partitioned
silver tables; reports on the "energy potential" of each reading are built
from silver with DataFrame operations only.  Every public function takes and
returns DataFrames (or Columns) so the pieces compose with ``df.transform``;
callers own the SparkSession.
"""

__version__ = "0.1.0"
