"""Data sources: DataFrames, files, catalog tables and external databases."""

from tableferry.sources.base import FrameSource, Source
from tableferry.sources.catalog import CatalogSource
from tableferry.sources.files import FileSource, delimited_source, write_delimited

__all__ = [
    "CatalogSource",
    "FileSource",
    "FrameSource",
    "Source",
    "delimited_source",
    "write_delimited",
]
