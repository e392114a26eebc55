"""Customer value and fraud-risk analytics for an online shop, built on Apache Spark.

`refresh` rebuilds all tables, `TableStore` reads them, and `Shop` builds the DataFrame for any model directly
from the input tables. Individual jobs are defined in each package's `jobs` module.
"""

from tillwatch.plans.refresh import refresh
from tillwatch.plans.shop import Shop
from tillwatch.settings import Settings
from tillwatch.sources.store import TableStore

__all__ = ["Settings", "Shop", "TableStore", "refresh"]
__version__ = "0.1.0"
