"""Load targets: Parquet directories, catalog tables and external databases."""

from tableferry.targets.base import BatchLabel, Target
from tableferry.targets.catalog import CatalogTarget
from tableferry.targets.folder import FolderTarget

__all__ = ["BatchLabel", "CatalogTarget", "FolderTarget", "Target"]
