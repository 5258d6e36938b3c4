"""casebook: case-records analytics on Spark.

The library loads and validates related tables of crime cases, answers
relational, hierarchical and temporal questions over them, applies bulk
changes, works with JSON case documents and keeps dashboard aggregates
current in batch or streaming. Every job is a DataFrame plan that Spark
distributes; nothing passes whole through the driver.
"""

from casebook.session import get_session, work_folder
from casebook.tables import read_table, CORE_TABLES

__all__ = ["get_session", "work_folder", "read_table", "CORE_TABLES"]
